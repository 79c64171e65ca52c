"""Offer completion model: will a member who receives an offer complete it?

Examples are (member, offer) pairs built from the events: every known offer
with something to complete that a member received, labelled 1 when the member completed that offer at
least once.  Features are the member's age, income, gender and join year and
the offer's type, difficulty, reward and duration.  A logistic regression is
fitted with Spark ML (distributed gradient steps over the examples), on a
train part chosen by a hash of the member id so that one member's offers never
straddle train and held-out data.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import Imputer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.operators.rewards import COMPLETED, INFORMATIONAL, RECEIVED, member_attributes

NUMERIC = ["age", "income", "join_year", "difficulty", "reward", "duration"]
CATEGORICAL = ["gender", "offer_type"]
HELD_OUT_BUCKETS = 5  # one in five members is held out


def offer_examples(parsed: DataFrame, customers: DataFrame) -> DataFrame:
    """One row per (member, known offer) received: attributes and label.
    Informational offers cannot be completed and are left out.

    ``parsed`` are distinct events with their offer's attributes.  They are
    counted per member and offer before members join."""
    pairs = (
        parsed.where((F.col("offer_type") != INFORMATIONAL) & F.col("event").isin(RECEIVED, COMPLETED))
        .groupBy("customer_id", "offer_id")
        .agg(
            F.count_if(F.col("event") == RECEIVED).alias("_received"),
            F.count_if(F.col("event") == COMPLETED).alias("_completed"),
            F.first("offer_type").alias("offer_type"),
            F.first("difficulty").alias("difficulty"),
            F.first("reward").alias("reward"),
            F.first("duration").alias("duration"),
        )
        .where(F.col("_received") > 0)
        .join(member_attributes(customers, null_rules=True), "customer_id")
        .withColumn("join_year", F.year("member_since"))
    )
    return pairs.select(
        "customer_id",
        "offer_id",
        *CATEGORICAL,
        *[F.col(c).cast("double").alias(c) for c in NUMERIC],
        (F.col("_completed") > 0).cast("double").alias("label"),
        (F.pmod(F.xxhash64("customer_id"), F.lit(HELD_OUT_BUCKETS)) == 0).alias("held_out"),
    )


def completion_pipeline() -> Pipeline:
    filled = [f"{c}_filled" for c in NUMERIC]
    indexed = [f"{c}_index" for c in CATEGORICAL]
    encoded = [f"{c}_vec" for c in CATEGORICAL]
    return Pipeline(
        stages=[
            Imputer(inputCols=NUMERIC, outputCols=filled, strategy="median"),
            StringIndexer(inputCols=CATEGORICAL, outputCols=indexed, handleInvalid="keep"),
            OneHotEncoder(inputCols=indexed, outputCols=encoded, handleInvalid="keep"),
            VectorAssembler(inputCols=filled + encoded, outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01, standardization=True),
        ]
    )


def offer_completion_model(parsed: DataFrame, customers: DataFrame) -> DataFrame:
    """Fit on the train members and score every example.

    Columns: customer_id, offer_id, offer_type, completed (the label),
    completion_probability, predicted, held_out."""
    # The pipeline reads the examples once per stage and once per iteration:
    # a reliable checkpoint (in spark.checkpoint.dir) cuts the lineage so the
    # event preparation runs once.
    examples = offer_examples(parsed, customers).checkpoint()
    model = completion_pipeline().fit(examples.where(~F.col("held_out")))
    scored = model.transform(examples)
    return scored.select(
        "customer_id",
        "offer_id",
        "offer_type",
        F.col("label").cast("int").alias("completed"),
        vector_to_array("probability")[1].alias("completion_probability"),
        F.col("prediction").cast("int").alias("predicted"),
        "held_out",
    )
