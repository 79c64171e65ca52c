"""Home-furnishing order cleaning and promotion analyses over
``furniture_orders``.

The raw export is cleaned by ``prepare_orders``: a missing shipping address
becomes ``'Unknown'``, ``sales_date`` text becomes a timestamp (bad text fails
the job) and ``city`` is taken from the address.  Every row is kept; repeated
rows are reported by ``storelens.operators.quality.duplicate_row_count`` but
never removed.  "Completed" means ``status = 'completed'`` exactly.  Analyses
take the prepared rows.  Groups with a null key are dropped where the analysis
groups by product or category, and a group whose sales are all null sums to 0.

Each ``*_SQL`` constant states the same result in SQL over a view named
``furniture_orders``; the tests run it in DuckDB.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storelens.functions.rates import mean, ratio
from storelens.functions.text import city_from_address, rupiah_label, strip_whitespace

COMPLETED = "completed"
UNKNOWN_ADDRESS = "Unknown"
SALES_DATE_FORMAT = "yyyy-MM-dd HH:mm:ss"
MONEY_SUM = "decimal(28,2)"


def _money_total(c: str = "total_sales") -> Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast(MONEY_SUM)


def fill_missing_address(d: DataFrame, value: str = UNKNOWN_ADDRESS) -> DataFrame:
    """Replace a null shipping address; other values are unchanged."""
    return d.withColumn("shipping_address", F.coalesce(F.col("shipping_address"), F.lit(value)))


def parse_sales_date(d: DataFrame, fmt: str = SALES_DATE_FORMAT) -> DataFrame:
    """``sales_date`` text to a timestamp without time zone; null stays null and
    text that is not a valid time fails the job."""
    text = F.col("sales_date")
    # Raises on bad text under ANSI mode; the explicit check covers sessions
    # that run without it.
    parsed = F.to_timestamp_ntz(text, F.lit(fmt))
    checked = F.when(
        text.isNotNull() & parsed.isNull(),
        F.raise_error(F.concat(F.lit("sales_date is not a valid time: "), text)),
    ).otherwise(parsed)
    return d.withColumn("sales_date", checked)


def extract_city(d: DataFrame) -> DataFrame:
    """Add ``city``: the address text after its last comma, stripped."""
    return d.withColumn("city", city_from_address(F.col("shipping_address")))


def prepare_orders(d: DataFrame) -> DataFrame:
    """The cleaned orders: address filled, time parsed, city derived."""
    return extract_city(parse_sales_date(fill_missing_address(d)))


_STRIP = r"'^[\s\x{0B}\x{85}\x{1c}-\x{1f}\pZ]+|[\s\x{0B}\x{85}\x{1c}-\x{1f}\pZ]+$'"
_PREP_CTE = f"""
prep AS (
  SELECT order_id, CAST(strptime(sales_date, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS sales_date,
         product_name, category, status, COALESCE(shipping_address, 'Unknown') AS shipping_address,
         price, quantity, discount, total_sales,
         regexp_replace(regexp_extract(COALESCE(shipping_address, 'Unknown'), '[^,]*$'), {_STRIP}, '', 'g') AS city
  FROM furniture_orders
)"""

PREPARE_ORDERS_SQL = "WITH " + _PREP_CTE + "\nSELECT * FROM prep"


def unknown_address_count(d: DataFrame) -> DataFrame:
    """Raw rows whose address is missing or exactly 'Unknown'.  One row."""
    addr = F.col("shipping_address")
    return d.agg(F.count_if(addr.isNull() | (addr == UNKNOWN_ADDRESS)).alias("total_unknown"))


UNKNOWN_ADDRESS_COUNT_SQL = """
SELECT CAST(COUNT(CASE WHEN shipping_address IS NULL OR shipping_address = 'Unknown' THEN 1 END) AS BIGINT)
       AS total_unknown
FROM furniture_orders
"""

DUPLICATE_ROW_COUNT_SQL = """
SELECT CAST((SELECT COUNT(*) FROM furniture_orders) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM furniture_orders))
       AS BIGINT) AS total_duplicated
"""


def _completed(prepared: DataFrame) -> DataFrame:
    return prepared.where(F.col("status") == COMPLETED)


def revenue_by_city(prepared: DataFrame) -> DataFrame:
    """Completed revenue per city, largest first."""
    return (
        _completed(prepared)
        .groupBy("city")
        .agg(_money_total().alias("total_sales"))
        .orderBy(F.desc("total_sales"), F.asc_nulls_last("city"))
    )


REVENUE_BY_CITY_SQL = (
    "WITH "
    + _PREP_CTE
    + """
SELECT city, CAST(COALESCE(SUM(total_sales), 0) AS DECIMAL(28,2)) AS total_sales
FROM prep WHERE status = 'completed' GROUP BY city ORDER BY total_sales DESC, city
"""
)


def city_revenue_trend(prepared: DataFrame) -> DataFrame:
    """Completed revenue per city and by how much it grows per month: the slope of
    the least-squares line over all months with a sale anywhere in the shop.

    A city's slope is the sum of its revenues, each times the month's distance
    from the mean month, over the sum of squared distances; months without a
    sale add nothing.  Null if there is only one month."""
    months = F.year("sales_date") * 12 + F.month("sales_date")
    monthly = (
        _completed(prepared)
        .where(F.col("sales_date").isNotNull())
        .groupBy("city", months.alias("_month"))
        .agg(_money_total().alias("_sales"))
    )
    calendar = monthly.select("_month").distinct()
    middle = calendar.agg(F.avg("_month")).scalar()
    spread = calendar.agg(F.var_pop("_month") * F.count("_month")).scalar()
    return (
        monthly.groupBy("city")
        .agg(
            _money_total("_sales").alias("total_sales"),
            F.sum((F.col("_month") - middle) * F.col("_sales").cast("double")).alias("_weighted"),
        )
        .select("city", "total_sales", F.try_divide("_weighted", spread).alias("monthly_trend"))
        .orderBy(F.desc("monthly_trend"), F.asc_nulls_last("city"))
    )


CITY_REVENUE_TREND_SQL = (
    "WITH "
    + _PREP_CTE
    + """, o AS (
  SELECT city, year(sales_date) * 12 + month(sales_date) AS m, total_sales FROM prep
  WHERE status = 'completed' AND sales_date IS NOT NULL
), g AS (
  SELECT c.city, m.m, CAST(COALESCE(SUM(total_sales), 0) AS DECIMAL(28,2)) AS y
  FROM (SELECT DISTINCT city FROM o) c CROSS JOIN (SELECT DISTINCT m FROM o) m
  LEFT JOIN o ON o.city IS NOT DISTINCT FROM c.city AND o.m = m.m GROUP BY 1, 2
)
SELECT city, CAST(SUM(y) AS DECIMAL(28,2)) AS total_sales,
       CASE WHEN COUNT(*) > 1 THEN regr_slope(CAST(y AS DOUBLE), m) END AS monthly_trend
FROM g GROUP BY city
"""
)


def revenue_by_district(prepared: DataFrame) -> DataFrame:
    """Completed orders and revenue per district within each city, with the
    district's rank in its city.  An address without a comma has no district."""
    address = F.col("shipping_address")
    district = F.when(address.contains(","), strip_whitespace(F.substring_index(F.substring_index(address, ",", -2), ",", 1)))
    totals = (
        _completed(prepared)
        .groupBy("city", district.alias("district"))
        .agg(F.count(F.lit(1)).alias("orders"), _money_total().alias("total_sales"))
    )
    rank = F.rank().over(Window.partitionBy("city").orderBy(F.desc("total_sales")))
    return totals.withColumn("city_rank", rank).orderBy(F.asc_nulls_last("city"), "city_rank", F.asc_nulls_last("district"))


REVENUE_BY_DISTRICT_SQL = (
    "WITH "
    + _PREP_CTE
    + """, d AS (
  SELECT city, CASE WHEN contains(shipping_address, ',')
                    THEN regexp_replace(string_split(shipping_address, ',')[-2], '^\\s+|\\s+$', '', 'g') END AS district,
         total_sales
  FROM prep WHERE status = 'completed'
), t AS (
  SELECT city, district, COUNT(*) AS orders, CAST(COALESCE(SUM(total_sales), 0) AS DECIMAL(28,2)) AS total_sales
  FROM d GROUP BY city, district
)
SELECT *, CAST(RANK() OVER (PARTITION BY city ORDER BY total_sales DESC) AS INTEGER) AS city_rank FROM t
"""
)


def city_product_gaps(prepared: DataFrame) -> DataFrame:
    """Every city and product: the revenue beside what it would be if the city divided
    its spending among products as all other cities together do.  An index below
    100 means that the city buys less of the product than they do."""
    sold = _completed(prepared).dropna(subset=["product_name", "total_sales"]).groupBy("city", "product_name").agg(_money_total().alias("_own"))
    # One entry per product of the catalogue.
    products = sold.groupBy("product_name").agg(F.sum("_own").alias("_product"))
    catalogue = products.agg(F.collect_list(F.struct("product_name", "_product"))).scalar()
    cities = sold.groupBy("city").agg(F.sum("_own").alias("_city")).withColumn("_all", sold.agg(F.sum("_own")).scalar())
    every = cities.select("*", F.inline(catalogue)).join(sold, ["city", "product_name"], "left")
    own = F.coalesce("_own", F.lit(0)).cast(MONEY_SUM)
    others = ratio(F.col("_product") - F.col("total_sales"), F.col("_all") - F.col("_city"))
    return (
        every.withColumn("total_sales", own)
        .withColumn("expected_sales", F.col("_city").cast("double") * others)
        .select("city", "product_name", "total_sales", "expected_sales", (100 * ratio("total_sales", "expected_sales")).alias("sales_index"))
    )


CITY_PRODUCT_GAPS_SQL = (
    "WITH "
    + _PREP_CTE
    + """, o AS (SELECT city, product_name AS p, total_sales AS t FROM prep
         WHERE status = 'completed' AND product_name IS NOT NULL AND total_sales IS NOT NULL),
g AS (
  SELECT c.city, q.p AS product_name, CAST(COALESCE((SELECT SUM(t) FROM o WHERE o.city = c.city AND o.p = q.p), 0) AS DECIMAL(28,2)) AS total_sales,
         (SELECT SUM(t) FROM o WHERE o.city = c.city) AS whole,
         (SELECT SUM(t) FROM o WHERE o.city <> c.city AND o.p = q.p) AS elsewhere,
         (SELECT SUM(t) FROM o WHERE o.city <> c.city) AS whole_elsewhere
  FROM (SELECT DISTINCT city FROM o) c CROSS JOIN (SELECT DISTINCT p FROM o) q
), e AS (
  SELECT city, product_name, total_sales,
         CAST(whole AS DOUBLE) * CAST(COALESCE(elsewhere, 0) AS DOUBLE) / NULLIF(CAST(whole_elsewhere AS DOUBLE), 0) AS expected_sales FROM g
)
SELECT *, 100.0 * CAST(total_sales AS DOUBLE) / NULLIF(expected_sales, 0) AS sales_index FROM e
"""
)


def city_revenue_labels(prepared: DataFrame) -> DataFrame:
    """``revenue_by_city`` with a short rupiah label per city."""
    return revenue_by_city(prepared).withColumn("label", rupiah_label(F.col("total_sales")))


CITY_REVENUE_LABELS_SQL = (
    "WITH "
    + _PREP_CTE
    + """, r AS (
  SELECT city, CAST(COALESCE(SUM(total_sales), 0) AS DECIMAL(28,2)) AS total_sales
  FROM prep WHERE status = 'completed' GROUP BY city
)
SELECT city, total_sales,
       CASE WHEN CAST(total_sales AS DOUBLE) >= 1e9 THEN 'Rp ' || format('{:.2f}', CAST(total_sales AS DOUBLE) / 1e9) || ' Miliar'
            WHEN CAST(total_sales AS DOUBLE) >= 1e6 THEN 'Rp ' || format('{:.2f}', CAST(total_sales AS DOUBLE) / 1e6) || ' Juta'
            ELSE 'Rp ' || format('{:,.0f}', CAST(total_sales AS DOUBLE)) END AS label
FROM r ORDER BY total_sales DESC, city
"""
)


def revenue_by_city_and_category(prepared: DataFrame) -> DataFrame:
    """Completed rows and revenue per city and named category."""
    return (
        _completed(prepared)
        .where(F.col("category").isNotNull())
        .groupBy("city", "category")
        .agg(F.count(F.lit(1)).alias("orders"), _money_total().alias("total_sales"))
        .orderBy("city", "category")
    )


REVENUE_BY_CITY_AND_CATEGORY_SQL = (
    "WITH "
    + _PREP_CTE
    + """
SELECT city, category, COUNT(*) AS orders, CAST(COALESCE(SUM(total_sales), 0) AS DECIMAL(28,2)) AS total_sales
FROM prep WHERE status = 'completed' AND category IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 2
"""
)


def furniture_monthly_revenue(prepared: DataFrame) -> DataFrame:
    """Completed rows and revenue per calendar month of the sale time."""
    return (
        _completed(prepared)
        .where(F.col("sales_date").isNotNull())
        .groupBy(F.trunc(F.to_date("sales_date"), "month").alias("month_start"))
        .agg(F.count(F.lit(1)).alias("orders"), _money_total().alias("total_sales"))
        .orderBy("month_start")
    )


FURNITURE_MONTHLY_REVENUE_SQL = (
    "WITH "
    + _PREP_CTE
    + """
SELECT CAST(date_trunc('month', sales_date) AS DATE) AS month_start, COUNT(*) AS orders,
       CAST(COALESCE(SUM(total_sales), 0) AS DECIMAL(28,2)) AS total_sales
FROM prep WHERE status = 'completed' AND sales_date IS NOT NULL GROUP BY 1 ORDER BY 1
"""
)


def promo_orders(prepared: DataFrame) -> DataFrame:
    """Completed rows sold with a discount (a null discount never qualifies)."""
    return _completed(prepared).where(F.col("discount") > 0)


PROMO_ORDERS_SQL = "WITH " + _PREP_CTE + "\nSELECT * FROM prep WHERE status = 'completed' AND discount > 0"


def promo_vs_full_price(prepared: DataFrame) -> DataFrame:
    """Completed rows with and without a discount: rows, revenue, mean order
    revenue and mean quantity."""
    return (
        _completed(prepared)
        .where(F.col("discount").isNotNull())
        .groupBy((F.col("discount") > 0).alias("promo"))
        .agg(
            F.count(F.lit(1)).alias("orders"),
            _money_total().alias("total_sales"),
            mean("total_sales").alias("avg_total"),
            mean("quantity").alias("avg_quantity"),
        )
        .orderBy("promo")
    )


PROMO_VS_FULL_PRICE_SQL = (
    "WITH "
    + _PREP_CTE
    + """
SELECT discount > 0 AS promo, COUNT(*) AS orders, CAST(COALESCE(SUM(total_sales), 0) AS DECIMAL(28,2)) AS total_sales,
       CAST(SUM(total_sales) AS DOUBLE) / NULLIF(CAST(COUNT(total_sales) AS DOUBLE), 0) AS avg_total,
       CAST(SUM(quantity) AS DOUBLE) / NULLIF(CAST(COUNT(quantity) AS DOUBLE), 0) AS avg_quantity
FROM prep WHERE status = 'completed' AND discount IS NOT NULL GROUP BY 1 ORDER BY 1
"""
)


def promo_product_summary(prepared: DataFrame) -> DataFrame:
    """Revenue, mean discount and mean quantity per named product over
    discounted completed rows, by revenue."""
    return (
        promo_orders(prepared)
        .where(F.col("product_name").isNotNull())
        .groupBy("product_name")
        .agg(
            _money_total().alias("total_sales"),
            mean("discount").alias("avg_discount"),
            mean("quantity").alias("avg_quantity"),
        )
        .orderBy(F.desc("total_sales"), F.asc("product_name"))
    )


PROMO_PRODUCT_SUMMARY_SQL = (
    "WITH "
    + _PREP_CTE
    + """
SELECT product_name, CAST(COALESCE(SUM(total_sales), 0) AS DECIMAL(28,2)) AS total_sales,
       CAST(SUM(discount) AS DOUBLE) / NULLIF(CAST(COUNT(discount) AS DOUBLE), 0) AS avg_discount,
       CAST(SUM(quantity) AS DOUBLE) / NULLIF(CAST(COUNT(quantity) AS DOUBLE), 0) AS avg_quantity
FROM prep WHERE status = 'completed' AND discount > 0 AND product_name IS NOT NULL
GROUP BY product_name ORDER BY total_sales DESC, product_name
"""
)

TOP_N = 5


def top_promo_products(prepared: DataFrame, n: int = TOP_N) -> DataFrame:
    """The first ``n`` rows of ``promo_product_summary`` (a top-k report)."""
    return promo_product_summary(prepared).limit(n)


TOP_PROMO_PRODUCTS_SQL = PROMO_PRODUCT_SUMMARY_SQL.rstrip() + "\nLIMIT 5\n"


def _price_sales_pairs(prepared: DataFrame) -> DataFrame:
    return promo_orders(prepared).where(F.col("price").isNotNull() & F.col("total_sales").isNotNull()).select(
        F.col("price").cast("double").alias("x"), F.col("total_sales").cast("double").alias("y")
    )


def price_sales_correlation(prepared: DataFrame) -> DataFrame:
    """Pearson correlation of unit price and order revenue over discounted
    completed rows.  Null with fewer than two pairs or a constant column.

    Uses Spark's mergeable moment aggregates (map-side partial results, no
    sort, numerically stable updates)."""
    pairs = _price_sales_pairs(prepared)
    r = F.try_divide(F.covar_samp("x", "y"), F.stddev_samp("x") * F.stddev_samp("y"))
    # Clamp rounding noise into [-1, 1]; least/greatest skip nulls, so keep a
    # null coefficient null.
    clamped = F.when(r.isNotNull(), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))
    return pairs.agg(F.count(F.lit(1)).alias("pairs"), clamped.alias("correlation"))


def promo_price_sales_fit(prepared: DataFrame) -> DataFrame:
    """Least-squares line total_sales = intercept + slope * price over the
    same pairs.  Both null with fewer than two pairs or a constant price."""
    pairs = _price_sales_pairs(prepared)
    stats = pairs.agg(
        F.count(F.lit(1)).alias("pairs"),
        F.covar_samp("x", "y").alias("_cxy"),
        F.var_samp("x").alias("_vx"),
        F.avg("x").alias("_mx"),
        F.avg("y").alias("_my"),
    )
    slope = F.try_divide(F.col("_cxy"), F.when(F.col("_vx") > 0, F.col("_vx")))
    return stats.select(
        "pairs",
        slope.alias("slope"),
        (F.col("_my") - slope * F.col("_mx")).alias("intercept"),
    )


def discount_distribution(prepared: DataFrame) -> DataFrame:
    """Box-plot statistics of the discount per named category over
    discounted completed rows: quartiles with linear interpolation, whiskers
    at the furthest values within 1.5 IQR of the box (never inside the box),
    and the number of values outside the fences.

    Discounts take few distinct values, so rows are first counted per
    (category, discount); exact percentiles are taken over that small table
    with the counts as frequencies, and the whiskers from a join of the
    quartiles back to it."""
    dist = (
        promo_orders(prepared)
        .where(F.col("category").isNotNull())
        .groupBy("category", F.col("discount").cast("double").alias("value"))
        .agg(F.count(F.lit(1)).alias("freq"))
    )
    quart = dist.groupBy("category").agg(
        F.sum("freq").alias("n"),
        F.percentile(F.col("value"), [0.25, 0.5, 0.75], F.col("freq")).alias("_q"),
    )
    quart = quart.select(
        "category",
        "n",
        F.col("_q")[0].alias("q1"),
        F.col("_q")[1].alias("median"),
        F.col("_q")[2].alias("q3"),
    ).withColumn("_iqr", F.col("q3") - F.col("q1"))
    low = F.col("q1") - F.lit(1.5) * F.col("_iqr")
    high = F.col("q3") + F.lit(1.5) * F.col("_iqr")
    joined = dist.join(quart, "category").withColumn("_low", low).withColumn("_high", high)
    v = F.col("value")
    return (
        joined.groupBy("category", "n", "q1", "median", "q3")
        .agg(
            F.min(F.when(v >= F.col("_low"), v)).alias("_wl"),
            F.max(F.when(v <= F.col("_high"), v)).alias("_wh"),
            F.coalesce(F.sum(F.when((v < F.col("_low")) | (v > F.col("_high")), F.col("freq"))), F.lit(0))
            .cast("bigint")
            .alias("outliers"),
        )
        .select(
            "category",
            F.col("n").cast("bigint").alias("n"),
            "q1",
            "median",
            "q3",
            F.least(F.col("_wl"), F.col("q1")).alias("whisker_low"),
            F.greatest(F.col("_wh"), F.col("q3")).alias("whisker_high"),
            "outliers",
        )
        .orderBy("category")
    )


DISCOUNT_DISTRIBUTION_SQL = (
    "WITH "
    + _PREP_CTE
    + """, d AS (
  SELECT category, CAST(discount AS DOUBLE) AS value FROM prep
  WHERE status = 'completed' AND discount > 0 AND category IS NOT NULL
), q AS (
  SELECT category, COUNT(*) AS n, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
         quantile_cont(value, 0.75) AS q3
  FROM d GROUP BY category
), f AS (
  SELECT q.*, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q
)
SELECT f.category, f.n, f.q1, f.median, f.q3,
       LEAST(MIN(CASE WHEN d.value >= f.lo THEN d.value END), f.q1) AS whisker_low,
       GREATEST(MAX(CASE WHEN d.value <= f.hi THEN d.value END), f.q3) AS whisker_high,
       CAST(COUNT(CASE WHEN d.value < f.lo OR d.value > f.hi THEN 1 END) AS BIGINT) AS outliers
FROM f JOIN d ON d.category = f.category
GROUP BY f.category, f.n, f.q1, f.median, f.q3, f.lo, f.hi
ORDER BY 1
"""
)


def approx_discount_quartiles(prepared: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate discount quartiles per named category over discounted
    completed rows: each quartile is a discount that occurs, within
    1/accuracy of the target rank; the row count is exact."""
    q = F.percentile_approx(F.col("discount").cast("double"), [0.25, 0.5, 0.75], accuracy)
    return (
        promo_orders(prepared)
        .where(F.col("category").isNotNull())
        .groupBy("category")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select(
            "category",
            "n",
            F.col("_q")[0].alias("q1"),
            F.col("_q")[1].alias("median"),
            F.col("_q")[2].alias("q3"),
        )
        .orderBy("category")
    )


def discount_effect_by_category(prepared: DataFrame) -> DataFrame:
    """Completed rows, units, revenue, mean quantity and mean order revenue per
    named category at each known discount level, full price (0) included, so
    each level can be read against the category's full-price row."""
    return (
        _completed(prepared)
        .where(F.col("category").isNotNull() & F.col("discount").isNotNull())
        .groupBy("category", "discount")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("units"),
            _money_total().alias("total_sales"),
            mean("quantity").alias("avg_quantity"),
            mean("total_sales").alias("avg_total"),
        )
        .orderBy("category", "discount")
    )


DISCOUNT_EFFECT_BY_CATEGORY_SQL = (
    "WITH "
    + _PREP_CTE
    + """
SELECT category, discount, COUNT(*) AS orders, CAST(COALESCE(SUM(quantity), 0) AS BIGINT) AS units,
       CAST(COALESCE(SUM(total_sales), 0) AS DECIMAL(28,2)) AS total_sales,
       CAST(SUM(quantity) AS DOUBLE) / NULLIF(CAST(COUNT(quantity) AS DOUBLE), 0) AS avg_quantity,
       CAST(SUM(total_sales) AS DOUBLE) / NULLIF(CAST(COUNT(total_sales) AS DOUBLE), 0) AS avg_total
FROM prep WHERE status = 'completed' AND category IS NOT NULL AND discount IS NOT NULL
GROUP BY category, discount ORDER BY category, discount
"""
)
