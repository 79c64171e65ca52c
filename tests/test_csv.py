"""CSV loaders on small made-up exports."""

from __future__ import annotations

import datetime as dt
import os

from storelens.sources.csv import load_orders_csv, load_rewards_table


def test_types_are_inferred_from_all_rows(spark, scratch_dir):
    path = os.path.join(scratch_dir, "inferred.csv")
    with open(path, "w") as f:
        f.write("id,price,at,note,extra.col,none\n1,2,2025-01-02 03:04:05,N/A,x,\nNA,2.5,,7,y,null\n")
    df = load_orders_csv(spark, path, schema=None)
    assert [t for _, t in df.dtypes] == ["bigint", "double", "timestamp", "bigint", "string", "string"]
    assert [tuple(r) for r in df.orderBy("id").collect()] == [
        (None, 2.5, None, 7, "y", None),
        (1, 2.0, dt.datetime(2025, 1, 2, 3, 4, 5), None, "x", None),
    ]


def test_one_large_file_is_read_in_parts(spark, scratch_dir):
    path = os.path.join(scratch_dir, "large.csv")
    with open(path, "w") as f:
        f.write("customer_id,event,value,time\n" + "".join(f"c{i},transaction,{{'amount': {i}}},1\n" for i in range(20_000)))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100k")
    try:
        df = load_rewards_table(spark, path, "reward_events")
        assert df.rdd.getNumPartitions() > 3 and df.count() == 20_000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
