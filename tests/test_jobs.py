"""Jobs that write tables: schema checks, failures on bad data, reruns that
replace instead of append, CSV loaders, and the completion model."""

from __future__ import annotations

import os
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from storelens.operators import modeling, quality
from storelens.operators import rewards as R
from storelens.plans import furniture, kitchen, rewards
from storelens.sources.csv import load_orders_csv, load_rewards_table, write_csv
from storelens.sources.tables import SchemaMismatch, conform
from storelens.sources.schemas import KITCHEN_ORDERS, REWARD_CUSTOMERS, REWARD_EVENTS
from tests import fixtures
from tests.conftest import sf_dir


def test_valid_orders_ingest_replaces_on_rerun(spark, scratch_dir):
    source = os.path.join(sf_dir("odd"), "kitchen_orders.parquet")
    target = os.path.join(scratch_dir, "valid_orders")
    first = kitchen.ingest_valid_orders(spark, source, target).count()
    second = kitchen.ingest_valid_orders(spark, source, target).count()
    raw = spark.read.parquet(source)
    assert first == second == raw.where("order_id IS NOT NULL").count()
    assert spark.read.parquet(target).where("order_id IS NULL").count() == 0


def test_declared_schema_is_enforced(spark, scratch_dir):
    wrong = fixtures.kitchen(spark).withColumn("quantity", F.col("quantity").cast("string"))
    path = os.path.join(scratch_dir, "wrong_orders")
    wrong.write.mode("overwrite").parquet(path)
    with pytest.raises(SchemaMismatch):
        kitchen.ingest_valid_orders(spark, path, os.path.join(scratch_dir, "never"))
    with pytest.raises(SchemaMismatch):
        conform(fixtures.kitchen(spark).drop("price"), KITCHEN_ORDERS, "kitchen_orders")


def test_rewards_tables_ingest_writes_ten_audit_rows(spark, scratch_dir):
    audit = rewards.ingest_tables(spark, sf_dir("odd"), os.path.join(scratch_dir, "rewards_tables"))
    got = {(r.table_name, r.rule, r.column_name): r.violations for r in audit.collect()}
    assert len(got) == 10
    assert got[("reward_offers", "duplicate_key", "offers_id")] == 0
    assert got[("reward_customers", "null_key", "customer_id")] == 0
    assert ("reward_events", "too_long", "event") in got


def test_constraint_audit_counts_violations(spark):
    from storelens.operators.quality import constraint_violations

    # made-up member rows: a repeated key, a null key and an over-long gender
    rows = [("a", 20170101, "F", 30, 1), ("a", 20170101, "F", 30, 1), (None, 20170101, "F", 30, 1), ("b", 20170101, "X" * 11, 30, 1)]
    df = spark.createDataFrame(rows, fixtures.REWARD_CUSTOMERS)
    got = {(r.rule, r.column_name): r.violations for r in constraint_violations(df, "m", "customer_id", {"customer_id": 150, "gender": 10}).collect()}
    assert got == {("null_key", "customer_id"): 1, ("duplicate_key", "customer_id"): 1, ("too_long", "customer_id"): 0, ("too_long", "gender"): 1}


def test_clean_table_rebuild_replaces(spark, scratch_dir):
    ev, cu, of = fixtures.events(spark), fixtures.customers(spark), fixtures.offers(spark)
    target = os.path.join(scratch_dir, "clean_events")
    assert rewards.prepare_clean_events(ev, cu, of, target).count() == 13
    assert rewards.prepare_clean_events(ev, cu, of, target).count() == 13


def test_bad_payload_fails_the_prepare_job(spark, scratch_dir):
    # made-up broken payload
    ev = fixtures.events(spark, fixtures.EVENT_ROWS + [("c1", "transaction", "{'amount': 1,,}", 3)])
    with pytest.raises(Exception):
        rewards.prepare_clean_events(ev, fixtures.customers(spark), fixtures.offers(spark), os.path.join(scratch_dir, "bad"))


def test_reports_write_every_result(spark, scratch_dir):
    index = kitchen.sales_report(spark, fixtures.kitchen(spark), os.path.join(scratch_dir, "kreport")).collect()
    assert len(index) == 15 and {r.statement for r in index} == set(kitchen.REPORT_STATEMENTS)
    rindex = rewards.offer_report(
        spark, fixtures.events(spark), fixtures.customers(spark), fixtures.offers(spark), os.path.join(scratch_dir, "rreport")
    ).collect()
    assert {r.result: r.rows for r in rindex}["post_view_transactions"] == 1
    labels = furniture.sales_report(spark, fixtures.furniture(spark), os.path.join(scratch_dir, "freport")).collect()
    assert [r.label for r in labels] == ["Rp 1.35 Miliar", "Rp 1.12 Juta", "Rp 3,800", "Rp 500"]
    assert spark.read.parquet(os.path.join(scratch_dir, "freport", "duplicate_row_count")).first()[0] == 1


def test_furniture_prepare_job_reports_repeats(spark, scratch_dir):
    root = os.path.join(scratch_dir, "fprep")
    out = furniture.prepare_orders_table(spark, fixtures.furniture(spark), root)
    assert out.count() == 7
    assert spark.read.parquet(os.path.join(root, "duplicate_row_count")).first()[0] == 1


def test_csv_loaders_handle_odd_cells(spark, scratch_dir):
    # made-up export rows with quoted commas, doubled quotes, line breaks and NA cells
    path = os.path.join(scratch_dir, "odd.csv")
    with open(path, "w") as f:
        f.write("order_id,sales_date,product_name,category,status,shipping_address,price,quantity,discount,total_sales\n")
        f.write('FO1,2025-01-01 10:00:00,"Sofa ""Deluxe""",Living,completed,"Jl. A, Beji,\nDepok",100.00,1,0.1000,90.00\n')
        f.write("FO2,NA,N/A,Living,completed,,100.00,NA,null,90.00\n")
    df = load_orders_csv(spark, path, multi_line=True)
    rows = {r.order_id: r for r in df.collect()}
    assert rows["FO1"].product_name == 'Sofa "Deluxe"'
    assert rows["FO1"].shipping_address == "Jl. A, Beji,\nDepok"
    assert rows["FO1"].discount == D("0.1000")
    assert rows["FO2"].sales_date is None and rows["FO2"].product_name is None and rows["FO2"].quantity is None
    assert rows["FO2"].shipping_address is None and rows["FO2"].discount is None


def test_csv_round_trip_of_the_event_log(spark, scratch_dir):
    ev = spark.read.parquet(os.path.join(sf_dir("odd"), "reward_events.parquet"))
    path = os.path.join(scratch_dir, "events_csv")
    write_csv(ev, path)
    back = load_rewards_table(spark, path, "reward_events")
    assert back.schema == REWARD_EVENTS
    assert back.exceptAll(ev).count() == 0 and ev.exceptAll(back).count() == 0


def test_completion_model_learns_who_completes(spark):
    """Made-up members: those of 45 and more complete the offer, but for a tenth."""
    people = [(f"m{i}", 20180101, "FM"[i % 2], 20 + i % 50, 50000) for i in range(600)]
    log = [(p[0], "offer received", "{'offer id': 'b'}", 0) for p in people]
    log += [(p[0], "offer received", "{'offer id': 'i'}", 0) for p in people]
    log += [
        (p[0], "offer completed", "{'offer_id': 'b'}", 5) for i, p in enumerate(people) if (p[3] >= 45) != (i % 11 == 0)
    ]
    parsed = R.attach_offers(R.distinct_parsed_events(fixtures.events(spark, log)), fixtures.offers(spark))
    scored = modeling.offer_completion_model(parsed, spark.createDataFrame(people, REWARD_CUSTOMERS))
    rows = scored.where("held_out").collect()
    assert scored.count() == 600 and len(rows) > 50
    yes = [r.completion_probability for r in rows if r.completed]
    no = [r.completion_probability for r in rows if not r.completed]
    auc = sum((y > n) + (y == n) / 2 for y in yes for n in no) / (len(yes) * len(no))
    assert auc > 0.75


def test_approximate_counts_stay_within_their_error(spark):
    v = rewards.clean(spark, sf_dir("sf0.01")).cache()
    active = v.where("age is not null and event in ('offer completed', 'transaction')")
    exact = R.with_segments(active).groupBy("age_distribution", "income_level").agg(F.count_distinct("customer_id").alias("n"))
    found = R.approx_loyal_segment_customers(v).join(exact, ["age_distribution", "income_level"], "full")
    types = v.where("event = 'offer completed'").groupBy(F.col("offer_type").alias("t")).agg(F.count_distinct("customer_id").alias("n"))
    by_type = R.approx_successful_customers_by_type(v)
    by_type = by_type.join(types, by_type["offer_type"].eqNullSafe(types["t"]), "full")
    for df in (found, by_type):
        rows = df.collect()
        assert rows and all(abs(r.approx_customers - r.n) <= 0.05 * r.n for r in rows)
    v.unpersist()


def test_profile_of_the_cookware_orders(spark):
    orders = fixtures.kitchen(spark)
    profile = {r[0]: tuple(r[1:]) for r in quality.profile_with_duplicates(orders.union(orders.where("order_id = '5'"))).collect()}
    assert list(profile) == orders.columns
    assert profile["order_id"] == ("string", 9, 10, 1)
    assert profile["city_clean"] == ("string", 7, 10, 1)  # order 5 has no city, nor has the empty row
    assert profile["shipping_fee"] == ("decimal(18,2)", 8, 10, 1)
