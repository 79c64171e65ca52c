"""From raw documents to packed training windows, in five stages.

``STAGES`` lists the stages in order; each takes (spark, docs, folder of tables)
and returns what it keeps.  ``run`` writes every stage's result as Parquet to
the shared checkpoint folder and reads it back for the next, so a lost executor
or a restart costs one stage at most.  Documents are known by their doc_id: rows
without one are dropped, and rows that repeat one are one document's copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm import decontamination, jaccard, language_id, packing, quality
from storelens.llm.storage import stored

#: Least mean probability of a document's language.
MIN_LANGUAGE_SCORE = 0.5


def _keep(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose doc_id is in ``ids``."""
    return docs.join(ids.select("doc_id"), "doc_id", "left_semi").select(docs.columns)


def good_quality(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drops documents that repeat themselves or consist of symbols."""
    return _keep(docs, quality.quality_rules(docs).where("kept"))


def known_language(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drops documents without letters or in no language that the corpus knows.  Where
    no document names its language there is none to know, and all stay."""
    network = language_id.train(docs)
    if network is None:
        return docs
    found = language_id.identify(docs, network)
    return _keep(docs, found.where((F.col("lang_pred") != language_id.UNDETERMINED) & (F.col("score") >= MIN_LANGUAGE_SCORE)))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keeps the first document of each group of near duplicates."""
    return _keep(docs, jaccard.similar_groups(docs).where("doc_id = component_id")).dropDuplicates(["doc_id"])


def without_benchmark(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drops documents that repeat a benchmark passage."""
    benchmark = spark.read.parquet(f"{base_dir.rstrip('/')}/benchmark.parquet")
    leaks = decontamination.find_passages(docs, benchmark).select("doc_id")
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """All tokens of the remaining documents in windows of 1024."""
    return packing.pack(docs)


STAGES = [
    ("quality rules", good_quality),
    ("language identification", known_language),
    ("near duplicates", without_near_duplicates),
    ("benchmark decontamination", without_benchmark),
    ("packing", packed),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """The packed windows of the documents in ``base_dir``."""
    docs = spark.read.parquet(f"{base_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return docs
