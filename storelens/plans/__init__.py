"""Jobs: each reads a folder of parquet tables and runs one analysis.

Every job has the signature ``job(spark, base_dir)``; ``base_dir`` holds one
``<table>.parquet`` per input table.  Jobs that own an output table write it
under the shared folder named by ``spark.checkpoint.dir`` and return the
written table read back, so later steps start from stored data instead of
re-running the lineage.
"""
