"""Cookware sales jobs over ``<base_dir>/kitchen_orders.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.operators import baskets
from storelens.operators import customers as C
from storelens.operators import kitchen as K
from storelens.operators import quality, stock, value_groups
from storelens.session import job_dir
from storelens.sources.schemas import KITCHEN_ORDERS
from storelens.sources.sinks import write_parquet_tables
from storelens.sources.tables import conform, read_table, table_path


def orders(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "kitchen_orders")


def valid_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    return K.valid_orders(orders(spark, base_dir))


def shipping_by_product(spark: SparkSession, base_dir: str) -> DataFrame:
    return K.shipping_by_product(orders(spark, base_dir))


def units_by_product(spark: SparkSession, base_dir: str) -> DataFrame:
    return K.units_by_product(orders(spark, base_dir))


def revenue_by_product(spark: SparkSession, base_dir: str) -> DataFrame:
    return K.revenue_by_product(orders(spark, base_dir))


def period_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    return K.period_sales(orders(spark, base_dir))


def quarterly_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    return K.quarterly_sales(orders(spark, base_dir))


def city_shipping_spread(spark: SparkSession, base_dir: str) -> DataFrame:
    return K.city_shipping_spread(orders(spark, base_dir))


def city_shipping_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    return K.city_shipping_ranking(orders(spark, base_dir))


def refund_share(spark: SparkSession, base_dir: str) -> DataFrame:
    return K.refund_share(orders(spark, base_dir))


def avg_quantity_by_product(spark: SparkSession, base_dir: str) -> DataFrame:
    return K.avg_quantity_by_product(orders(spark, base_dir))


def category_monthly_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    return K.category_monthly_revenue(orders(spark, base_dir))


def peak_month_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    return K.peak_month_by_category(orders(spark, base_dir))


def pareto_products(spark: SparkSession, base_dir: str) -> DataFrame:
    return K.pareto_products(orders(spark, base_dir))


def pareto_products_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    return K.pareto_products_by_category(orders(spark, base_dir))


def repeat_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    return K.repeat_customers(orders(spark, base_dir))


def avg_purchase_gap(spark: SparkSession, base_dir: str) -> DataFrame:
    return K.avg_purchase_gap(orders(spark, base_dir))


def fastest_repeat_customer(spark: SparkSession, base_dir: str) -> DataFrame:
    return K.fastest_repeat_customer(orders(spark, base_dir))


def customer_purchase_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return K.customer_purchase_profile(orders(spark, base_dir))


def refund_rate_by_product(spark: SparkSession, base_dir: str) -> DataFrame:
    return K.refund_rate_by_product(orders(spark, base_dir))


def recoverable_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    return K.recoverable_revenue(orders(spark, base_dir))


def refund_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    return K.refund_by_category(orders(spark, base_dir))


def kitchen_orders_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.profile_with_duplicates(orders(spark, base_dir))


def ingest_valid_orders(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Read order files with the declared schema (failing on a column of
    another type), keep rows with an order id and write them to ``target``.

    The write replaces the target, so a rerun or a restart after a failure
    leaves each kept row in the table exactly as often as in the input."""
    raw = conform(spark.read.parquet(source), KITCHEN_ORDERS, "kitchen_orders")
    K.valid_orders(raw).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def kitchen_orders_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    return ingest_valid_orders(
        spark, table_path(base_dir, "kitchen_orders"), job_dir(spark, base_dir, "kitchen", "valid_orders")
    )


# The fifteen statements of the cookware sales analysis, in report order.
REPORT_STATEMENTS = {
    "valid_orders": K.valid_orders,
    "shipping_by_product": K.shipping_by_product,
    "units_by_product": K.units_by_product,
    "revenue_by_product": K.revenue_by_product,
    "period_sales": K.period_sales,
    "city_shipping_spread": K.city_shipping_spread,
    "refund_share": K.refund_share,
    "avg_quantity_by_product": K.avg_quantity_by_product,
    "peak_month_by_category": K.peak_month_by_category,
    "pareto_products": K.pareto_products,
    "repeat_customers": K.repeat_customers,
    "avg_purchase_gap": K.avg_purchase_gap,
    "fastest_repeat_customer": K.fastest_repeat_customer,
    "refund_rate_by_product": K.refund_rate_by_product,
    "recoverable_revenue": K.recoverable_revenue,
}


def sales_report(spark: SparkSession, source: DataFrame, target: str) -> DataFrame:
    """Run all fifteen statements over one order table and store each result
    as its own parquet table under ``target``.

    The order table is scanned fresh by each statement (parquet pruning keeps
    every scan to the columns it needs); the writes are submitted side by
    side.  Returns an index of the results: statement, rows and path."""
    paths = write_parquet_tables({name: op(source) for name, op in REPORT_STATEMENTS.items()}, target)
    frames = [
        spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("statement"), "rows", F.lit(path).alias("path")
        )
        for name, path in paths.items()
    ]
    return quality.union_all(frames)


def kitchen_sales_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return sales_report(spark, orders(spark, base_dir), job_dir(spark, base_dir, "kitchen", "report"))


def refund_rate_by_city(spark: SparkSession, base_dir: str) -> DataFrame:
    return K.refund_rate_by_city(orders(spark, base_dir))


def repeat_gap_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    return K.repeat_gap_by_category(orders(spark, base_dir))


def refund_rate_by_product_and_city(spark: SparkSession, base_dir: str) -> DataFrame:
    return K.refund_rate_by_product_and_city(orders(spark, base_dir))


def customer_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.customer_retention(orders(spark, base_dir))


def free_shipping_cost(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.free_shipping_cost(orders(spark, base_dir))


def weekly_demand_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stores the forecast and, beside it, a table with its error so far."""
    root = job_dir(spark, base_dir, "kitchen", "demand_forecast")
    C.weekly_demand_forecast(orders(spark, base_dir)).write.mode("overwrite").parquet(f"{root}/forecast")
    forecast = spark.read.parquet(f"{root}/forecast")
    C.forecast_error(forecast).write.mode("overwrite").parquet(f"{root}/error")
    return forecast


def product_bundles(spark: SparkSession, base_dir: str) -> DataFrame:
    return baskets.product_bundles(orders(spark, base_dir))


def stock_levels(spark: SparkSession, base_dir: str) -> DataFrame:
    return stock.stock_levels(orders(spark, base_dir))


def refund_alarms(spark: SparkSession, base_dir: str) -> DataFrame:
    return stock.refund_alarms(orders(spark, base_dir))


def repurchase_after_refund(spark: SparkSession, base_dir: str) -> DataFrame:
    return stock.repurchase_after_refund(orders(spark, base_dir))


def customer_value_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    return value_groups.customer_value_groups(orders(spark, base_dir), job_dir(spark, base_dir, "kitchen", "value_groups"))
