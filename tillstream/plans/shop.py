"""Analytics queries for product sales and user behaviour."""

from pyspark.sql import DataFrame, SparkSession

from tillstream.reports import estimates, products, users
from tillstream.sources.tables import read_table
from tillstream.workspace import materialize


def category_revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up views, purchases, buyers and revenue by category and day, with subtotal/total rows."""
    return products.category_revenue_rollup(read_table(spark, data_dir, "user_events"))


def product_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute viewer-to-buyer conversion for each product."""
    return products.product_conversion(
        read_table(spark, data_dir, "user_events"),
        read_table(spark, data_dir, "product_catalog"),
    )


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five best-selling products per category and week."""
    return products.top_products_per_category(
        read_table(spark, data_dir, "user_events")
    )


def product_label_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the history of each product's name and category from its events."""
    return products.product_label_history(read_table(spark, data_dir, "user_events"))


def bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs that users purchase on the same day, with their lift."""
    return products.bought_together(read_table(spark, data_dir, "user_events"))


def product_navigation_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by their centrality in the user navigation graph."""
    return products.product_navigation_rank(read_table(spark, data_dir, "user_events"))


def user_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each user's activity, spending, recency and favourite category."""
    return users.user_activity_summary(read_table(spark, data_dir, "user_events"))


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's events, with entry and exit products and spend per session."""
    return users.user_sessions(read_table(spark, data_dir, "user_events"))


def purchase_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each purchase to the buyer's last view of that product in the prior 24 hours."""
    return users.purchase_attribution(read_table(spark, data_dir, "user_events"))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention for weekly cohorts of new users."""
    return users.cohort_retention(read_table(spark, data_dir, "user_events"))


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact counts of daily active, new and rolling seven-day active users."""
    return users.rolling_active_users(read_table(spark, data_dir, "user_events"))


def approx_distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save daily HyperLogLog sketches per category and merge them to estimate weekly users."""
    sketches = estimates.daily_user_sketches(read_table(spark, data_dir, "user_events"))
    return estimates.weekly_users(materialize(sketches, "user-sketches"))


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the users and products that account for at least 1% of all events."""
    return estimates.find_heavy_hitters(read_table(spark, data_dir, "user_events"))
