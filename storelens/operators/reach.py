"""How long offers take to be completed, and which channels get them seen.

Both read the offer journeys of ``storelens.operators.journeys``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storelens.functions.rates import percent_half_up
from storelens.operators.journeys import JOURNEYS_CTE, targeting_segments


def offer_completion_curve(journeys: DataFrame, last_time: Column) -> DataFrame:
    """Per offer type and hours since receipt: the share of offers completed by then
    if all stayed open that long.  Offers that closed earlier, or were still open at
    ``last_time``, count up to that hour only (a Kaplan-Meier estimate).

    Journeys are first counted per type and length, so the windows sort a row per hour
    that an offer can be open."""
    end = F.coalesce("completed_time", F.least("last_open_time", last_time))
    lengths = journeys.groupBy("offer_type", (F.col("completed_time").isNotNull()).alias("_done"), (end - F.col("received_time")).alias("hours_since_received"))
    counted = (
        lengths.agg(F.count(F.lit(1)).alias("_n"))
        .groupBy("offer_type", "hours_since_received")
        .agg(F.sum("_n").alias("_all"), F.sum(F.when(F.col("_done"), F.col("_n")).otherwise(0)).alias("completed"))
    )
    by_hours = Window.partitionBy("offer_type").orderBy("hours_since_received")
    later = by_hours.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    at_risk = counted.withColumn("open_journeys", F.sum("_all").over(later)).where("completed > 0")
    # A share of 1 has no logarithm; from there on everything is completed.
    stays = F.log(1 - F.nullif("completed", "open_journeys") / F.col("open_journeys"))
    everyone = F.max(F.col("completed") == F.col("open_journeys")).over(by_hours)
    rate = F.when(everyone, 100.0).otherwise(100.0 * (1 - F.exp(F.sum(stays).over(by_hours))))
    return at_risk.select(
        "offer_type", F.col("hours_since_received").cast("int").alias("hours_since_received"), "open_journeys", "completed", rate.alias("completed_rate")
    )


OFFER_COMPLETION_CURVE_SQL = (
    "WITH "
    + JOURNEYS_CTE
    + """, l AS (
  SELECT offer_type, completed_time IS NOT NULL AS done,
         COALESCE(completed_time, LEAST(last_open_time, (SELECT MAX(time) FROM clean))) - received_time AS h
  FROM journeys
), r AS (
  SELECT offer_type, h AS hours_since_received, COUNT(*) AS completed,
         (SELECT COUNT(*) FROM l o WHERE o.offer_type = l.offer_type AND o.h >= l.h) AS open_journeys
  FROM l WHERE done GROUP BY offer_type, h
)
SELECT offer_type, CAST(hours_since_received AS INTEGER) AS hours_since_received, open_journeys, completed,
       100 * (1 - product(1 - completed / open_journeys) OVER (PARTITION BY offer_type ORDER BY hours_since_received)) AS completed_rate
FROM r
"""
)


def channel_reach(journeys: DataFrame, customers: DataFrame, offers: DataFrame) -> DataFrame:
    """Share of received offers that members of an age band viewed, per channel that
    the offer uses, beside that of the band's offers without the channel.

    Journeys are first counted per member and offer, then per band and offer; only
    those few rows meet the channels."""
    counts = journeys.groupBy("customer_id", "offer_id").agg(F.count(F.lit(1)).alias("_n"), F.count("viewed_time").alias("_seen"))
    bands = counts.join(targeting_segments(customers).select("customer_id", "age_distribution"), "customer_id")
    per_offer = bands.groupBy("age_distribution", "offer_id").agg(F.sum("_n").alias("_n"), F.sum("_seen").alias("_seen"))
    names = F.array_distinct(F.regexp_extract_all("channels", F.lit("'([^']*)'")))
    used = per_offer.join(offers.select(F.col("offers_id").alias("offer_id"), names.alias("_channels")), "offer_id")
    total = used.groupBy("age_distribution").agg(F.sum("_n").alias("_band_n"), F.sum("_seen").alias("_band_seen"))
    per_channel = (
        used.select("age_distribution", F.explode("_channels").alias("channel"), "_n", "_seen")
        .groupBy("channel", "age_distribution")
        .agg(F.sum("_n").alias("received"), F.sum("_seen").alias("viewed"))
    )
    both = per_channel.join(total.withColumnRenamed("age_distribution", "_band"), F.col("age_distribution").eqNullSafe(F.col("_band")))
    return both.select(
        "channel",
        "age_distribution",
        "received",
        "viewed",
        percent_half_up("viewed", "received").alias("view_rate"),
        percent_half_up(F.col("_band_seen") - F.col("viewed"), F.col("_band_n") - F.col("received")).alias("other_view_rate"),
    )


CHANNEL_REACH_SQL = (
    "WITH "
    + JOURNEYS_CTE
    + """, j AS (
  SELECT viewed_time, list_distinct(regexp_extract_all(channels, '''([^'']*)''', 1)) AS used,
         CASE WHEN age = 118 THEN NULL WHEN age < 29 THEN 'Gen Z (<29 tahun)' WHEN age <= 40 THEN 'Gen Millenial (29-40)'
              WHEN age <= 56 THEN 'Gen X (41-56)' ELSE 'Gen Boomer (> 56)' END AS age_distribution
  FROM journeys JOIN reward_customers USING (customer_id) JOIN reward_offers ON offers_id = offer_id
), c AS (SELECT DISTINCT UNNEST(used) AS channel FROM j), g AS (
  SELECT channel, age_distribution, COUNT(*) FILTER (list_contains(used, channel)) AS received,
         COUNT(viewed_time) FILTER (list_contains(used, channel)) AS viewed,
         COUNT(*) FILTER (NOT list_contains(used, channel)) AS others,
         COUNT(viewed_time) FILTER (NOT list_contains(used, channel)) AS others_viewed
  FROM j CROSS JOIN c GROUP BY 1, 2
)
SELECT channel, age_distribution, received, viewed, CAST((20000 * viewed + received) // (2 * received) AS DOUBLE) / 100.0 AS view_rate,
       CASE WHEN others > 0 THEN CAST((20000 * others_viewed + others) // (2 * others) AS DOUBLE) / 100.0 END AS other_view_rate
FROM g WHERE received > 0
"""
)
