"""Queries on revenue, products, customers and individual orders."""

from pyspark.sql import DataFrame, SparkSession

from coldhaul.operators.history import accepted_snapshots
from coldhaul.operators.star import build_conformed_star
from coldhaul.queries.dataset import ORDER_LOADS, PRODUCT_LOADS, Dataset, scratch_table
from coldhaul.reports import customers, estimates, orders, products, sales
from coldhaul.schemas import CUSTOMERS, ORDERS, PRODUCTS


def revenue_by_zone_category_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders and revenue by customer zone, product category and month."""
    return sales.revenue_by(
        Dataset(spark, data_dir).star(), ["zona", "categoria", "anio", "mes"]
    )


def revenue_conformed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue by zone, category and month, counting each order once even if unmatched."""
    dataset = Dataset(spark, data_dir)
    star = build_conformed_star(
        dataset.clean(ORDERS), dataset.typed(CUSTOMERS), dataset.typed(PRODUCTS)
    )
    group_cols = ["known_customer", "zona", "known_product", "categoria", "anio", "mes"]
    return sales.revenue_by(star, group_cols)


def sales_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of orders, revenue and buyers over five segment attributes, with subtotals."""
    return sales.segment_cube(Dataset(spark, data_dir).star())


def sales_time_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders and revenue by year, month, day, hour of day and weekday."""
    return sales.time_series(Dataset(spark, data_dir).clean(ORDERS))


def sales_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue per category with weekly mean, month-to-date and prior-week values."""
    return sales.daily_trend(Dataset(spark, data_dir).star())


def top_products_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by revenue for each customer zone and month."""
    return sales.best_sellers(Dataset(spark, data_dir).star())


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by revenue and assign ABC classes by cumulative revenue share."""
    return products.abc_classes(Dataset(spark, data_dir).clean(ORDERS))


def product_copurchase_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs that are repeatedly ordered together, with support and lift."""
    return products.copurchase_pairs(Dataset(spark, data_dir).typed(ORDERS))


def orders_at_list_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each order with the catalogue price and category as of its order date."""
    dataset = Dataset(spark, data_dir)
    catalogue = accepted_snapshots(dataset.raw(PRODUCT_LOADS), PRODUCTS)
    return products.with_list_price(dataset.clean(ORDERS), catalogue)


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    return customers.rfm_scores(Dataset(spark, data_dir).clean(ORDERS))


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for cohorts of buyers grouped by first order month."""
    return customers.cohort_retention(Dataset(spark, data_dir).clean(ORDERS))


def customer_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customer IDs that belong to the same business using fuzzy name matching."""
    return customers.duplicate_groups(Dataset(spark, data_dir).typed(CUSTOMERS))


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert daily buyer sketches, then estimate daily and 28-day active customers from them."""
    sketch_table = scratch_table(spark, "buyer-sketches")
    daily_sketches = estimates.daily_buyer_sketches(
        Dataset(spark, data_dir).typed(ORDERS)
    )
    sketch_table.upsert({"extract": daily_sketches}, ["day"])
    return estimates.active_buyers(sketch_table.read())


def order_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize order status transitions and their durations in days."""
    return orders.status_transitions(Dataset(spark, data_dir).raw(ORDER_LOADS))


def order_amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose amount is a high outlier for their product."""
    return orders.amount_outliers(Dataset(spark, data_dir).clean(ORDERS))


def orders_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of about 5% of orders, stratified by status."""
    return orders.audit_sample(Dataset(spark, data_dir).clean(ORDERS))
