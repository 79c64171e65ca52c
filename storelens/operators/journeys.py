"""Offer journeys: each received offer from receipt to view to completion, and
the decisions that rest on them.

The inputs are the clean enriched events ``v`` of
``storelens.operators.rewards``.  Events are first counted per member, offer
and hour, so however busy a member is, the windows below sort a row per hour of
the test at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storelens.functions.bands import UNKNOWN_AGE
from storelens.functions.rates import percent_half_up, ratio
from storelens.operators.rewards import (
    CLEAN_CTE, COMPLETED, HOURS_PER_DAY, RECEIVED, TRANSACTION, VIEWED, customer_segments,
)
from storelens.sources.schemas import AMOUNT

COMPLETED_AFTER_VIEW = "completed after view"
COMPLETED_UNSEEN = "completed unseen"
ONLY_VIEWED = "viewed"
IGNORED = "ignored"


def offer_journeys(v: DataFrame) -> DataFrame:
    """One row per member, catalogue offer and hour of receipt.

    The offer is open from ``received_time`` to ``last_open_time``: for its
    duration, or until the hour before the member receives it again.
    ``viewed_time`` and ``completed_time`` are the first of each in that time."""
    per_hour = (
        v.where(F.col("offer_type").isNotNull() & F.col("event").isin(RECEIVED, VIEWED, COMPLETED))
        .groupBy("customer_id", "offer_id", "offer_type", "duration", "time")
        .agg(*(F.max(F.col("event") == event).alias(name) for event, name in ((RECEIVED, "_r"), (VIEWED, "_v"), (COMPLETED, "_c"))))
    )
    by_time = Window.partitionBy("customer_id", "offer_id").orderBy("time")
    receipt = F.when(F.col("_r"), F.col("time"))
    so_far = by_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    later = by_time.rowsBetween(1, Window.unboundedFollowing)
    in_time = F.col("time") <= F.col("received_time") + F.lit(HOURS_PER_DAY) * F.col("duration")
    journeys = (
        per_hour.withColumn("received_time", F.max(receipt).over(so_far))
        .withColumn("_next", F.min(receipt).over(later))
        .where(F.col("received_time").isNotNull())
        .groupBy("customer_id", "offer_id", "offer_type", "duration", "received_time")
        .agg(
            F.max(F.when(F.col("_r"), F.col("_next"))).alias("_next"),
            F.min(F.when(F.col("_v") & in_time, F.col("time"))).alias("viewed_time"),
            F.min(F.when(F.col("_c") & in_time, F.col("time"))).alias("completed_time"),
        )
    )
    closes = F.col("received_time") + F.lit(HOURS_PER_DAY) * F.col("duration")
    return journeys.select(
        "customer_id",
        "offer_id",
        "offer_type",
        "received_time",
        F.least(closes, F.col("_next") - 1).cast("int").alias("last_open_time"),
        "viewed_time",
        "completed_time",
        F.when(F.col("viewed_time") <= F.col("completed_time"), COMPLETED_AFTER_VIEW)
        .when(F.col("completed_time").isNotNull(), COMPLETED_UNSEEN)
        .when(F.col("viewed_time").isNotNull(), ONLY_VIEWED)
        .otherwise(IGNORED)
        .alias("outcome"),
    )


JOURNEYS_CTE = CLEAN_CTE + """, receipts AS (
  SELECT DISTINCT customer_id, offer_id, offer_type, duration, time AS received_time
  FROM clean WHERE event = 'offer received' AND offer_type IS NOT NULL
), opened AS (
  SELECT r.*, LEAST(received_time + 24 * duration, (
    SELECT MIN(n.received_time) - 1 FROM receipts n WHERE n.customer_id = r.customer_id AND n.offer_id = r.offer_id
      AND n.received_time > r.received_time)) AS last_open_time
  FROM receipts r
), firsts AS (
  SELECT o.customer_id, o.offer_id, o.offer_type, received_time, last_open_time,
         MIN(CASE WHEN event = 'offer viewed' THEN time END) AS viewed_time,
         MIN(CASE WHEN event = 'offer completed' THEN time END) AS completed_time
  FROM opened o LEFT JOIN clean e ON e.customer_id = o.customer_id AND e.offer_id = o.offer_id
    AND e.time BETWEEN received_time AND last_open_time
  GROUP BY ALL
), journeys AS (
  SELECT *, CASE WHEN viewed_time <= completed_time THEN 'completed after view'
                 WHEN completed_time IS NOT NULL THEN 'completed unseen'
                 WHEN viewed_time IS NOT NULL THEN 'viewed' ELSE 'ignored' END AS outcome
  FROM firsts
)"""

OFFER_JOURNEYS_SQL = "WITH " + JOURNEYS_CTE + "\nSELECT * FROM journeys"


def targeting_segments(customers: DataFrame) -> DataFrame:
    """Every member's age and income band; members of unknown age are a segment
    of their own, without bands."""
    known = customers.select("customer_id", (F.col("age") != UNKNOWN_AGE).alias("_known"))
    bands = ["age_distribution", "income_level"]
    segments = customer_segments(customers).join(known, "customer_id")
    return segments.select("customer_id", *(F.when(F.col("_known"), F.col(c)).alias(c) for c in bands))


def offer_targeting_plan(journeys: DataFrame, customers: DataFrame) -> DataFrame:
    """The offer type to send each member next: the one that most often led from
    a view to a completion in the member's segment.  Rates are compared exactly,
    as fractions; ties go to the first name.  Null where nothing was completed."""
    members = targeting_segments(customers)
    per_member = journeys.groupBy("customer_id", "offer_type").agg(
        F.count_if(F.col("outcome") == COMPLETED_AFTER_VIEW).alias("_done"), F.count(F.lit(1)).alias("_all")
    )
    per_type = (
        per_member.join(members, "customer_id")
        .groupBy("age_distribution", "income_level", "offer_type")
        .agg(F.sum("_done").alias("done"), F.sum("_all").alias("total"))
        .where("done > 0")
    )

    def better_first(a, b):
        exact = lambda x, y: x["done"].cast("decimal(18,0)") * y["total"].cast("decimal(18,0)")
        return (
            F.when(exact(a, b) > exact(b, a), -1).when(exact(a, b) < exact(b, a), 1)
            .when(a["offer_type"] < b["offer_type"], -1).otherwise(1)
        )

    ranked = F.array_sort(F.collect_list(F.struct("offer_type", "done", "total")), better_first)
    best = (
        per_type.groupBy(F.col("age_distribution").alias("_age"), F.col("income_level").alias("_income"))
        .agg(ranked[0].alias("_best"))
        .select("_age", "_income", "_best.offer_type", percent_half_up("_best.done", "_best.total").alias("response_rate"))
    )
    # One row per pair of bands, whatever the number of members.
    same = members["age_distribution"].eqNullSafe(best["_age"]) & members["income_level"].eqNullSafe(best["_income"])
    return members.join(F.broadcast(best), same, "left").drop("_age", "_income")


OFFER_TARGETING_PLAN_SQL = (
    "WITH "
    + JOURNEYS_CTE
    + """, m AS (
  SELECT customer_id,
         CASE WHEN age = 118 THEN NULL WHEN age < 29 THEN 'Gen Z (<29 tahun)' WHEN age <= 40 THEN 'Gen Millenial (29-40)'
              WHEN age <= 56 THEN 'Gen X (41-56)' ELSE 'Gen Boomer (> 56)' END AS age_distribution,
         CASE WHEN age = 118 THEN NULL WHEN income < 30000 THEN 'Lower Class' WHEN income <= 58020 THEN 'Lower Middle'
              WHEN income <= 94000 THEN 'Upper Middle' ELSE 'Upper Class' END AS income_level
  FROM reward_customers
), rates AS (
  SELECT age_distribution, income_level, offer_type,
         CAST(COUNT(*) FILTER (outcome = 'completed after view') AS BIGINT) AS done, COUNT(*) AS total
  FROM journeys JOIN m USING (customer_id) GROUP BY 1, 2, 3
), best AS (
  SELECT * FROM rates WHERE done > 0
  QUALIFY ROW_NUMBER() OVER (PARTITION BY age_distribution, income_level ORDER BY done / total DESC, offer_type) = 1
)
SELECT m.*, b.offer_type, CAST((20000 * done + total) // (2 * total) AS DOUBLE) / 100.0 AS response_rate
FROM m LEFT JOIN best b ON m.age_distribution IS NOT DISTINCT FROM b.age_distribution
  AND m.income_level IS NOT DISTINCT FROM b.income_level
"""
)


def _hours_covered(spans: DataFrame, *keys: str) -> DataFrame:
    """Adds ``_hours``: the hours of each span (start, end) that no earlier span of
    the same keys covers."""
    earlier = Window.partitionBy(*keys).orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    covered_to = F.greatest(F.max("end").over(earlier), F.col("start") - 1)
    return spans.withColumn("_hours", F.greatest(F.col("end") - covered_to, F.lit(0)))


def offer_spend_lift(v: DataFrame, journeys: DataFrame) -> DataFrame:
    """Spend per member and hour while a viewed offer is open, per offer type, and
    (null type) while none is.

    A member is exposed from the view to the completion, or to the close.  Hours
    are counted from the spans' ends, never listed; purchases look up the member's
    spans, of which there are few."""
    test = v.agg(F.min("time").alias("first"), F.max("time").alias("last"), F.count_distinct("customer_id").alias("members"))
    end = F.when(F.col("outcome") == COMPLETED_AFTER_VIEW, F.col("completed_time")).otherwise(F.col("last_open_time"))
    spans = journeys.where(F.col("outcome").isin(COMPLETED_AFTER_VIEW, ONLY_VIEWED)).select(
        "customer_id", "offer_type", F.col("viewed_time").alias("start"), F.least(end, test.select("last").scalar()).alias("end")
    )
    by_type = _hours_covered(spans, "customer_id", "offer_type").groupBy("offer_type").agg(F.sum("_hours").alias("member_hours"))
    exposed = _hours_covered(spans, "customer_id").agg(F.coalesce(F.sum("_hours"), F.lit(0)).alias("_exposed")).scalar()
    all_hours = F.coalesce(F.col("members") * (F.col("last") - F.col("first") + 1), F.lit(0))
    unexposed = test.select(F.lit(None).cast("string").alias("offer_type"), (all_hours - exposed).alias("member_hours"))

    purchases = v.where(F.col("event") == TRANSACTION).select("customer_id", "time", "amount")
    of_member = spans.groupBy("customer_id").agg(F.collect_set(F.struct("offer_type", "start", "end")).alias("_spans"))
    open_now = F.filter("_spans", lambda s: (s["start"] <= F.col("time")) & (s["end"] >= F.col("time")))
    types = F.array_distinct(F.transform(open_now, lambda s: s["offer_type"]))
    spent = (
        purchases.join(of_member, "customer_id", "left")
        .select("amount", F.explode_outer(types).alias("_type"))
        .groupBy("_type")
        .agg(F.count(F.lit(1)).alias("_tx"), F.sum("amount").alias("_spend"))
    )
    hours = by_type.unionByName(unexposed)
    return (
        hours.join(spent, hours["offer_type"].eqNullSafe(spent["_type"]), "left")
        .select(
            "offer_type",
            F.col("member_hours").cast("long").alias("member_hours"),
            F.coalesce("_tx", F.lit(0)).cast("long").alias("transactions"),
            F.coalesce("_spend", F.lit(0)).cast(AMOUNT).alias("spend"),
        )
        .withColumn("spend_per_hour", ratio("spend", "member_hours"))
        .orderBy(F.asc_nulls_last("offer_type"))
    )


OFFER_SPEND_LIFT_SQL = (
    "WITH "
    + JOURNEYS_CTE
    + """, hours AS (
  SELECT UNNEST(range(lo, hi + 1)) AS h FROM (SELECT MIN(time) AS lo, MAX(time) AS hi FROM clean)
), grid AS (
  SELECT customer_id, h FROM (SELECT DISTINCT customer_id FROM clean) CROSS JOIN hours
), exposed AS (
  SELECT DISTINCT j.customer_id, offer_type, h FROM journeys j JOIN hours
    ON h BETWEEN viewed_time AND CASE outcome WHEN 'viewed' THEN last_open_time ELSE completed_time END
  WHERE outcome IN ('viewed', 'completed after view')
), labelled AS (
  SELECT g.customer_id, g.h, e.offer_type FROM grid g LEFT JOIN exposed e ON e.customer_id = g.customer_id AND e.h = g.h
), bought AS (
  SELECT customer_id, time, COUNT(*) AS n, SUM(amount) AS spend FROM clean WHERE event = 'transaction' GROUP BY 1, 2
)
SELECT offer_type, COUNT(*) AS member_hours, CAST(COALESCE(SUM(n), 0) AS BIGINT) AS transactions,
       CAST(COALESCE(SUM(spend), 0) AS DECIMAL(38,18)) AS spend,
       CAST(COALESCE(SUM(spend), 0) AS DOUBLE) / COUNT(*) AS spend_per_hour
FROM labelled l LEFT JOIN bought b ON b.customer_id = l.customer_id AND b.time = l.h
GROUP BY offer_type
"""
)
