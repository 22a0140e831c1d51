"""Product reports: revenue, conversion, best sellers, label history, baskets and navigation."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    grouping_id,
    lit,
    row_number,
    sort_array,
    struct,
    try_divide,
    when,
)

from tillstream.functions.measures import (
    is_purchase,
    is_view,
    sum_revenue,
    sales_aggregates,
    sales_rollup_aggregates,
    total,
)
from tillstream.functions.times import (
    duration_micros,
    micros_between,
    utc_date,
    week_start,
)
from tillstream.operators.cooccurrence import count_cooccurrences
from tillstream.operators.graphs import page_rank
from tillstream.operators.joins import lookup_join
from tillstream.operators.ordered import (
    count_before,
    first_after,
    last_before,
    with_running_aggregates,
)
from tillstream.operators.sessions import SESSION_GAP
from tillstream.workspace import materialize, materialize_with_metrics


def category_revenue_rollup(events: DataFrame) -> DataFrame:
    """Aggregate views, purchases, revenue and distinct buyers over a cube of category and date."""
    category_col = "product_category"
    date_col = "event_date"
    # Pre-aggregate by buyer so the cube expands these rows to four grains instead of every event.
    per_buyer = events.groupBy(
        category_col,
        utc_date("event_timestamp").alias(date_col),
        when(is_purchase(), col("user_id")).alias("buyer"),
    ).agg(*sales_aggregates())
    grain = lit(["category_day", "category", "day", "total"])[grouping_id().cast("int")]
    sales_cube = per_buyer.cube(category_col, date_col).agg(
        grain.alias("grain"),
        *sales_rollup_aggregates(),
        count_distinct("buyer").alias("buyers"),
    )
    # cube() returns no grand total row for empty input, so add a placeholder.
    empty_total = events.sparkSession.range(1).select(lit("total").alias("grain"))
    return (
        sales_cube.unionByName(empty_total, allowMissingColumns=True)
        .groupBy("grain", category_col, date_col)
        .agg(*sales_rollup_aggregates(), total("buyers").alias("buyers"))
    )


def product_conversion(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute sales, viewers and view-to-purchase conversion per product, in the catalog or not."""
    event_time = col("event_timestamp")
    per_user = events.groupBy("product_id", "user_id").agg(
        *sales_aggregates(),
        F.min(when(is_view(), event_time)).alias("first_view"),
        F.max(when(is_purchase(), event_time)).alias("last_purchase"),
    )
    catalog_products = catalog.select("product_id", lit(True).alias("listing"))
    return (
        per_user.unionByName(catalog_products, allowMissingColumns=True)
        .groupBy("product_id")
        .agg(
            (count("listing") > 0).alias("listed"),
            *sales_rollup_aggregates(),
            count("first_view").alias("viewers"),
            count_if(col("last_purchase") >= col("first_view")).alias(
                "converted_viewers"
            ),
        )
        .withColumn("conversion_rate", try_divide("converted_viewers", "viewers"))
    )


def top_products_per_category(events: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` products by revenue for each week and category."""
    rank_window = Window.partitionBy("week_start", "product_category").orderBy(
        desc("revenue"), "product_id"
    )
    return (
        events.filter(is_purchase())
        .withColumn("week_start", week_start("event_timestamp"))
        .groupBy("week_start", "product_category", "product_id")
        .agg(count("*").alias("purchases"), sum_revenue().alias("revenue"))
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .select(
            "week_start",
            "product_category",
            "place",
            "product_id",
            "purchases",
            "revenue",
        )
    )


def product_label_history(events: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each product's name and category from its events."""
    keys = ["product_id"]
    order_cols = ["event_timestamp", "event_id"]
    label = struct("product_name", "product_category")
    numbered = with_running_aggregates(
        events.select(*keys, *order_cols, "product_name", "product_category"),
        keys,
        order_cols,
        previous=last_before(label),
        position=count_before(),
    )
    # Events with an unchanged label are counted in the same pass, in a row where `change` is null.
    event = struct(*numbered.drop("previous").columns)
    change = when(~label.eqNullSafe(col("previous")), event)
    change_counts = materialize(
        numbered.groupBy(*keys, change.alias("change")).count(), "labels"
    )
    product_totals = change_counts.groupBy(*keys).agg(F.sum("count").alias("count"))
    versions = with_running_aggregates(
        change_counts.filter(col("change").isNotNull()).select("change.*"),
        keys,
        order_cols,
        earlier_versions=count_before(),
        following=first_after(struct("event_timestamp", "position")),
    )
    end_position = coalesce("following.position", "count")
    return lookup_join(versions, product_totals, keys).select(
        "product_id",
        (col("earlier_versions") + 1).alias("version_no"),
        "product_name",
        "product_category",
        col("event_timestamp").alias("valid_from"),
        col("following.event_timestamp").alias("valid_to"),
        (end_position - col("position")).alias("events"),
    )


def bought_together(events: DataFrame, min_baskets: int = 2) -> DataFrame:
    """Find product pairs that co-occur in at least ``min_baskets`` baskets and compute their lift.

    A basket is the set of products one user bought on one day. A lift above 1 means that the pair
    is bought together more often than expected if the products were independent.
    """
    # Items are deduplicated, so the product count bounds basket size, even for shared accounts.
    baskets, metrics = materialize_with_metrics(
        events.filter(is_purchase())
        .groupBy("user_id", utc_date("event_timestamp"))
        .agg(sort_array(collect_set("product_id")).alias("items"))
        .select("items"),
        "baskets",
        baskets=count("*"),
    )
    item_counts = baskets.select(explode("items")).groupBy("col").count()
    pairs = (
        count_cooccurrences(baskets)
        .filter(col("baskets") >= min_baskets)
        .toDF("product_a", "product_b", "baskets")
        .transform(
            lookup_join, item_counts.toDF("product_a", "baskets_a"), ["product_a"]
        )
        .transform(
            lookup_join, item_counts.toDF("product_b", "baskets_b"), ["product_b"]
        )
    )
    lift_denominator = col("baskets_a").cast("double") * col("baskets_b")
    return pairs.withColumn(
        "lift", col("baskets") * float(metrics["baskets"]) / lift_denominator
    )


def product_navigation_rank(
    events: DataFrame, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Count transitions to and from each viewed product and compute its PageRank over them.

    A transition is two consecutive views of different products by one user, at most ``gap`` apart.
    """
    order_cols = ["event_timestamp", "event_id"]
    views = with_running_aggregates(
        events.filter(is_view()).select("user_id", *order_cols, "product_id"),
        ["user_id"],
        order_cols,
        previous=last_before(struct("product_id", "event_timestamp")),
    )
    prev_product = col("previous.product_id")
    idle_micros = micros_between("previous.event_timestamp", "event_timestamp")
    is_transition = (prev_product != col("product_id")) & (
        idle_micros <= duration_micros(gap)
    )
    # Keep non-transition views with a null source so that every viewed product appears as a target.
    view_counts = materialize(
        views.groupBy(
            when(is_transition, prev_product).alias("source"),
            col("product_id").alias("target"),
        ).agg(count("*").alias("weight")),
        "product-moves",
    )
    edges = view_counts.filter(col("source").isNotNull())
    scores = page_rank(
        view_counts.select(col("target").alias("node")).distinct(), edges
    )
    in_weights = edges.select("target", "weight").toDF("node", "moves_in")
    out_weights = edges.select("source", "weight").toDF("node", "moves_out")
    return (
        scores.unionByName(in_weights, allowMissingColumns=True)
        .unionByName(out_weights, allowMissingColumns=True)
        .groupBy(col("node").alias("product_id"))
        .agg(*(total(name).alias(name) for name in ("moves_in", "moves_out", "score")))
    )
