"""CSV ingest, stored tables, bucketed layout and JDBC round trips on small
rows the tests write themselves."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from basketflow.schema import RAW_SCHEMAS
from basketflow.sources.csv_ingest import ingest_csv, ingest_csv_table, read_csv_typed
from basketflow.streaming import file_ingest

# Made-up rows for the tests: quoted commas, doubled quotes, a CR LF inside a
# field, padding, a leading-zero id, columns out of declared order, one extra
# column, and one line whose timestamp does not parse.
ORDERS_CSV = (
    'order_status,order_id,customer_id,order_purchase_timestamp,note\n'
    '"delivered","007","c,1",2018-01-01 10:00:00,"say ""hi"""\n'
    '" shipped ","008","c2",2018-01-02 11:30:05,"two\r\nlines"\n'
    ',"009","c3",2018-01-03 00:00:00,\n'
    '"delivered","010","c4",not a time,x\n'
)


def _write(text: str) -> str:
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    path = os.path.join(folder, "orders.csv")
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(text)
    return path


def test_csv_ingest_keeps_text_and_quarantines_bad_lines(spark):
    path = _write(ORDERS_CSV)
    stored, rejected = ingest_csv_table(spark, "shop_orders", path, namespace="csv_test")
    got = {r.order_id: r for r in stored.collect()}
    assert set(got) == {"007", "008", "009"}
    assert got["007"].customer_id == "c,1" and got["007"].note == 'say "hi"'
    assert got["008"].order_status == " shipped " and got["008"].note == "two\r\nlines"
    assert got["008"].order_purchase_timestamp == dt.datetime(2018, 1, 2, 11, 30, 5)
    assert got["009"].order_status is None and got["009"].order_approved_at is None
    assert stored.columns[:8] == ["order_id", "customer_id", "order_status", "order_purchase_timestamp",
                                  "order_approved_at", "order_delivered_carrier_date",
                                  "order_delivered_customer_date", "order_estimated_delivery_date"]
    bad = rejected.collect()
    assert len(bad) == 1 and "not a time" in bad[0].raw_line and bad[0].source_file.endswith("orders.csv")
    # A rerun replaces, never appends.
    stored, _ = ingest_csv_table(spark, "shop_orders", path, namespace="csv_test")
    assert stored.count() == 3
    report = ingest_csv(spark, {"shop_orders": path}, namespace="csv_test").collect()
    assert [tuple(r) for r in report] == [("shop_orders", 3, 1)]


@pytest.mark.parametrize("city", ["sao\npaulo", 'a "b"\n\nc', "\nx"])
def test_csv_ingest_keeps_line_breaks_in_any_quoted_field(spark, city):
    # Made-up customers; the last column is the one with line breaks.
    quoted = city.replace('"', '""')
    path = _write("customer_id,customer_state,customer_city\n" f'c1,SP,"{quoted}"\n' "c2,RJ,rio\n")
    stored, rejected = ingest_csv_table(spark, "customers", path, namespace="break_test")
    assert {r["customer_id"]: r["customer_city"] for r in stored.collect()} == {"c1": city, "c2": "rio"}
    assert rejected.count() == 0


# Made-up damage: a quote that is never closed, in rows of a thousand customers.
@pytest.mark.parametrize("damage", ['c10,SP,"rio\n', 'c10,"SP,rio\n', 'c10,SP,ri"o\n'])
@pytest.mark.parametrize("bytes_a_task", [100_000, 1000])
def test_an_open_quote_costs_its_own_line_only(spark, damage, bytes_a_task):
    rows = [f"c{i},RJ,rio {i}\n" for i in range(1000)]
    rows[10] = damage
    rows[500] = 'c500,SP,"sao\n\npaulo, ""sp"""\n'
    rows[501] = 'c501,SP,"\n"\n'
    rows[700] = 'c700,SP,"a\r\nb"\r\n'
    path = _write("customer_id,customer_state,customer_city\n" + "".join(rows))
    limit = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(bytes_a_task))
    try:
        stored, rejected = ingest_csv_table(spark, "customers", path, namespace="quote_test")
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", limit)
    cities = {r["customer_id"]: r["customer_city"] for r in stored.collect()}
    special = {"c500": 'sao\n\npaulo, "sp"', "c501": "\n", "c700": "a\r\nb"}
    assert cities == {f"c{i}": f"rio {i}" for i in range(1000) if i != 10} | special and stored.count() == 999
    assert [r["raw_line"] for r in rejected.collect()] == [damage[:-1]]


def test_large_export_without_free_text_is_read_by_several_tasks(spark):
    rows = 20_000
    path = _write("customer_id,customer_zip_code_prefix\n" + "".join(f"c{i},{i}\n" for i in range(rows)) + "c,no number\n")
    limit = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "50000")
    try:
        parsed = read_csv_typed(spark, path, RAW_SCHEMAS["customers"])
        assert parsed.rdd.getNumPartitions() > 2
        stored, rejected = ingest_csv_table(spark, "customers", path, namespace="split_test")
        assert stored.agg(F.count("*"), F.count_distinct("customer_id"), F.max("customer_zip_code_prefix")).first()[:] == (
            rows, rows, rows - 1)
        assert [r.raw_line for r in rejected.collect()] == ["c,no number"]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", limit)


def test_streamed_files_match_columns_by_header(spark, tmp_path):
    # Made-up exports: columns in two orders, and one line with a score that is no number.
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.csv").write_text(
        "order_id,review_id,review_score\no1,r1,5\no2,r2,many\n", encoding="utf-8")
    (tmp_path / "in" / "b.csv").write_text("review_score,review_id,order_id\n4,r3,o3\n", encoding="utf-8")
    table, bad = str(tmp_path / "table"), str(tmp_path / "bad")
    file_ingest.start_file_ingest(spark, "order_reviews", str(tmp_path / "in"), table, bad,
                                  str(tmp_path / "checkpoint")).awaitTermination()
    rows = spark.read.parquet(table).select("order_id", "review_id", "review_score").collect()
    assert sorted(map(tuple, rows)) == [("o1", "r1", 5), ("o3", "r3", 4)]
    assert [r["raw_line"] for r in spark.read.parquet(bad).collect()] == ["o2,r2,many"]


def test_streamed_file_with_an_open_quote_keeps_its_other_rows(spark, tmp_path):
    # Made-up reviews; the second one has a quote too many, the third one a real line break.
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.csv").write_text(
        'review_id,order_id,review_comment_message\nr1,o1,good\nr2,o2,"bad\nr3,o3,"two\nlines"\nr4,o4,fine\n', encoding="utf-8")
    table, bad = str(tmp_path / "table"), str(tmp_path / "bad")
    file_ingest.start_file_ingest(spark, "order_reviews", str(tmp_path / "in"), table, bad,
                                  str(tmp_path / "checkpoint")).awaitTermination()
    rows = spark.read.parquet(table).select("review_id", "review_comment_message").collect()
    assert sorted(map(tuple, rows)) == [("r1", "good"), ("r3", "two\nlines"), ("r4", "fine")]
    assert [r["raw_line"] for r in spark.read.parquet(bad).collect()] == ['r2,o2,"bad']
