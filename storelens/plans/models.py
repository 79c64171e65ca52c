"""Model jobs over the loyalty programme tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storelens.operators import modeling
from storelens.operators import rewards as R
from storelens.plans.rewards import tables


def offer_completion_model(spark: SparkSession, base_dir: str) -> DataFrame:
    events, customers, offers = tables(spark, base_dir)
    return modeling.offer_completion_model(R.attach_offers(R.distinct_parsed_events(events), offers), customers)
