"""Home-furnishing jobs over ``<base_dir>/furniture_orders.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.operators import furniture as Fu
from storelens.operators import quality
from storelens.session import job_dir
from storelens.sources.sinks import write_parquet_tables
from storelens.sources.tables import read_table


def raw_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "furniture_orders")


def prepared(spark: SparkSession, base_dir: str) -> DataFrame:
    return Fu.prepare_orders(raw_orders(spark, base_dir))


def fill_missing_address(spark: SparkSession, base_dir: str) -> DataFrame:
    return Fu.fill_missing_address(raw_orders(spark, base_dir))


def parse_sales_date(spark: SparkSession, base_dir: str) -> DataFrame:
    return Fu.parse_sales_date(raw_orders(spark, base_dir))


def extract_city(spark: SparkSession, base_dir: str) -> DataFrame:
    return prepared(spark, base_dir)


def duplicate_row_count(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.duplicate_row_count(raw_orders(spark, base_dir))


def unknown_address_count(spark: SparkSession, base_dir: str) -> DataFrame:
    return Fu.unknown_address_count(raw_orders(spark, base_dir))


def _filled_and_parsed(d: DataFrame) -> DataFrame:
    return Fu.parse_sales_date(Fu.fill_missing_address(d))


def profile_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.profile_columns(_filled_and_parsed(raw_orders(spark, base_dir)))


def revenue_by_city(spark: SparkSession, base_dir: str) -> DataFrame:
    return Fu.revenue_by_city(prepared(spark, base_dir))


def revenue_by_district(spark: SparkSession, base_dir: str) -> DataFrame:
    return Fu.revenue_by_district(prepared(spark, base_dir))


def city_revenue_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    return Fu.city_revenue_labels(prepared(spark, base_dir))


def revenue_by_city_and_category(spark: SparkSession, base_dir: str) -> DataFrame:
    return Fu.revenue_by_city_and_category(prepared(spark, base_dir))


def furniture_monthly_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    return Fu.furniture_monthly_revenue(prepared(spark, base_dir))


def promo_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    return Fu.promo_orders(prepared(spark, base_dir))


def promo_vs_full_price(spark: SparkSession, base_dir: str) -> DataFrame:
    return Fu.promo_vs_full_price(prepared(spark, base_dir))


def promo_product_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return Fu.promo_product_summary(prepared(spark, base_dir))


def top_promo_products(spark: SparkSession, base_dir: str) -> DataFrame:
    return Fu.top_promo_products(prepared(spark, base_dir))


def price_sales_correlation(spark: SparkSession, base_dir: str) -> DataFrame:
    return Fu.price_sales_correlation(prepared(spark, base_dir))


def promo_price_sales_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    return Fu.promo_price_sales_fit(prepared(spark, base_dir))


def discount_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    return Fu.discount_distribution(prepared(spark, base_dir))


def approx_discount_quartiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return Fu.approx_discount_quartiles(prepared(spark, base_dir))


def discount_effect_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    return Fu.discount_effect_by_category(prepared(spark, base_dir))


def _write(df: DataFrame, path: str) -> str:
    df.write.mode("overwrite").parquet(path)
    return path


def prepare_orders_table(spark: SparkSession, raw: DataFrame, target: str) -> DataFrame:
    """Clean the raw export into a stored table at ``target``/orders.

    Before cleaning, the number of exact repeated rows is stored at
    ``target``/duplicate_row_count (repeats are reported, never removed).
    Bad ``sales_date`` text fails the job.  Returns the stored cleaned rows."""
    root = target.rstrip("/")
    _write(quality.duplicate_row_count(raw), f"{root}/duplicate_row_count")
    path = _write(Fu.prepare_orders(raw), f"{root}/orders")
    return spark.read.parquet(path)


def furniture_orders_prepare(spark: SparkSession, base_dir: str) -> DataFrame:
    return prepare_orders_table(spark, raw_orders(spark, base_dir), job_dir(spark, base_dir, "furniture", "prepared"))


def sales_report(spark: SparkSession, raw: DataFrame, target: str) -> DataFrame:
    """The whole home-furnishing analysis from the raw export.

    Stores the audits (repeated rows, unknown addresses, column profile), the
    cleaned orders and the promotion results (product summary, top five,
    price/revenue correlation, discount box-plot statistics) under ``target``,
    and returns completed revenue per city with its rupiah label."""
    root = target.rstrip("/")
    audits = write_parquet_tables(
        {
            "duplicate_row_count": quality.duplicate_row_count(raw),
            "unknown_address_count": Fu.unknown_address_count(raw),
            "profile_columns": quality.profile_columns(_filled_and_parsed(raw)),
            "orders": Fu.prepare_orders(raw),
        },
        root,
    )
    cleaned = spark.read.parquet(audits["orders"])
    results = write_parquet_tables(
        {
            "promo_product_summary": Fu.promo_product_summary(cleaned),
            "top_promo_products": Fu.top_promo_products(cleaned),
            "price_sales_correlation": Fu.price_sales_correlation(cleaned),
            "discount_distribution": Fu.discount_distribution(cleaned),
            "city_revenue_labels": Fu.city_revenue_labels(cleaned),
        },
        root,
    )
    return spark.read.parquet(results["city_revenue_labels"]).orderBy(F.desc("total_sales"), F.asc("city"))


def furniture_sales_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return sales_report(spark, raw_orders(spark, base_dir), job_dir(spark, base_dir, "furniture", "report"))


def city_product_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    return Fu.city_product_gaps(prepared(spark, base_dir))


def city_revenue_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    return Fu.city_revenue_trend(prepared(spark, base_dir))
