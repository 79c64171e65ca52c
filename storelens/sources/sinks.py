"""Writing several independent results of one job.

A report stores many small results computed from the same inputs.  Each write
is its own Spark job; run one after another, most of the cluster idles while a
small job finishes.  ``write_parquet_tables`` submits the writes from a few
driver threads, so Spark schedules their tasks side by side.  The results
themselves stay ordinary DataFrame plans; only the submission is concurrent.
"""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame

REPORT_WORKERS = 4


def write_parquet_tables(results: Mapping[str, DataFrame], root: str, workers: int = REPORT_WORKERS) -> dict[str, str]:
    """Write each result to ``root``/name as parquet (overwriting) and return
    name -> path in the order given.  A failed write fails the call after the
    others have finished."""
    base = root.rstrip("/")
    paths = {name: f"{base}/{name}" for name in results}

    def write(name: str) -> None:
        results[name].write.mode("overwrite").parquet(paths[name])

    with ThreadPoolExecutor(max_workers=max(1, workers)) as pool:
        futures = [pool.submit(write, name) for name in results]
    for f in futures:
        f.result()
    return paths
