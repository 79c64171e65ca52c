"""Where jobs keep the tables they write.

Written tables and stream checkpoints live in the shared folder that the
cluster names in ``spark.checkpoint.dir``, so they survive executor loss and
are visible to every node.  Jobs never pick a machine-local folder themselves.
"""

from __future__ import annotations

import zlib

from pyspark.sql import SparkSession

OUTPUT_SUBDIR = "storelens"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder configured for this session."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; configure a shared folder for "
            "job outputs and checkpoints"
        )
    return root.rstrip("/")


def output_dir(spark: SparkSession, *parts: str) -> str:
    """A folder under the shared checkpoint root for one job's outputs."""
    return "/".join([checkpoint_root(spark), OUTPUT_SUBDIR, *parts])


def job_dir(spark: SparkSession, base_dir: str, *parts: str) -> str:
    """The output folder of one job over the tables in ``base_dir``.  A rerun
    over the same tables replaces it; one over other tables has its own."""
    base = base_dir.rstrip("/")
    return output_dir(spark, *parts, f"{base.rsplit('/', 1)[-1]}-{zlib.crc32(base.encode()):08x}")
