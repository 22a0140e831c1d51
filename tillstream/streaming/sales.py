"""Live sales tables: totals by category and product, and price anomaly alerts."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    current_timestamp,
    grouping,
    lit,
    struct,
    when,
    zeroifnull,
)

from tillstream.folders import Folder
from tillstream.functions.measures import (
    SALES_COLUMNS,
    SALES_SCHEMA,
    is_purchase,
    sales_aggregates,
)
from tillstream.functions.times import HOUR, time_bucket_start
from tillstream.streaming.live_table import LiveAggregate, LiveLog

_HALF_CENT = Decimal("0.005")


class CategoryHourly(LiveAggregate):
    """Views, purchases, revenue and exact distinct users per hour and category.

    Spark keeps one state row per hour and category, plus one per user in that group. A streaming
    ``dropDuplicates`` would send every event of a hot key, such as a shared account, to one task;
    an aggregation combines them before the shuffle. A user is new if their first-seen and
    last-seen batches are the same.
    """

    keys = ("hour_start", "product_category")
    schema = f"hour_start timestamp, product_category string, {SALES_SCHEMA}, active_users long"

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        user_keys = [*self.keys, "user_id"]
        return (
            stream_df.withColumn(
                "hour_start", time_bucket_start("event_timestamp", HOUR)
            )
            .withColumn("batch_time", current_timestamp())
            .groupingSets([self.keys, user_keys], *user_keys)
            .agg(
                (grouping("user_id") == 0).alias("is_user"),
                (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
                *sales_aggregates(),
            )
        )

    def changed_rows(self, batch_df: DataFrame) -> DataFrame:
        is_user = col("is_user")
        updates_df = batch_df.groupBy(*self.keys).agg(
            *(F.max(when(~is_user, col(name))).alias(name) for name in SALES_COLUMNS),
            count_if(is_user & col("is_new")).alias("new_users"),
        )
        existing_df = self.table.read().select(*self.keys, "active_users")
        joined_df = updates_df.join(existing_df, list(self.keys), "left")
        return joined_df.withColumn(
            "active_users", zeroifnull("active_users") + col("new_users")
        )


class ProductTotals(LiveAggregate):
    """Running totals and the latest purchase price per product."""

    keys = ("product_id",)
    schema = f"product_id string, {SALES_SCHEMA}, last_price decimal(10,2), last_priced_at timestamp"

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        # Order by event time so that a late-arriving purchase cannot overwrite a newer price.
        is_priced_purchase = is_purchase() & col("price").isNotNull()
        latest = F.max(
            when(is_priced_purchase, struct("event_timestamp", "event_id", "price"))
        )
        return stream_df.groupBy("product_id").agg(
            *sales_aggregates(),
            latest["price"].alias("last_price"),
            latest["event_timestamp"].alias("last_priced_at"),
        )


class ProductCounts(LiveAggregate):
    """Event count across all event types and sales totals per product."""

    keys = ("product_id",)
    schema = f"product_id string, events long, {SALES_SCHEMA}"

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.groupBy("product_id").agg(
            count("*").alias("events"), *sales_aggregates()
        )


class PriceAlerts(LiveLog):
    """Purchases with an unknown product, no price, or a price outside the catalog tolerance."""

    schema = (
        "event_id string, product_id string, price decimal(10,2), base_price decimal(20,2), "
        "alert string"
    )

    def __init__(
        self, folder: Folder, catalog: DataFrame, tolerance: Decimal = Decimal("0.1")
    ):
        super().__init__(folder)
        self.catalog = catalog
        self.leeway = tolerance

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.filter(is_purchase()).select("event_id", "product_id", "price")

    def new_rows(self, batch_df: DataFrame) -> DataFrame:
        price = col("price")
        base_price = col("base_price")
        catalog_df = self.catalog.select(
            "product_id",
            base_price.try_cast("decimal(20,2)").alias("base_price"),
            lit(True).alias("listed"),
        )
        # The extra half cent allows for a valid price having been rounded to whole cents.
        alert = (
            when(col("listed").isNull(), "unknown_product")
            .when(price.isNull(), "no_price")
            .when(price < base_price * (1 - self.leeway) - _HALF_CENT, "too_low")
            .when(price > base_price * (1 + self.leeway) + _HALF_CENT, "too_high")
        )
        checked_df = batch_df.join(catalog_df, "product_id", "left").withColumn(
            "alert", alert
        )
        return checked_df.filter(col("alert").isNotNull()).hint("rebalance")
