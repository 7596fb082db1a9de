"""Table description checks and the modification stamp."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from stagemerge.functions.names import clean_name, split_names
from stagemerge.functions.stamp import stamp_literal, stamp_text
from stagemerge.plans.apply import apply_changes
from stagemerge.spec import MergeSpec, SpecError

LISTED = ["id", "client_id", "val", "op", "source_timestamp_ms"]


def test_names_are_trimmed_unquoted_and_lower_cased():
    assert clean_name('  "Result" ') == "result"
    assert split_names(' ID , "timestamp",, client_Id ') == ["id", "timestamp", "client_id"]
    assert split_names(None) == [] and split_names("  ") == []


def test_key_case_does_not_matter():
    spec = MergeSpec(name="t", columns=LISTED, keys=["ID", "Client_Id"])
    assert spec.keys == ("id", "client_id")
    assert spec.update_columns == ("val", "op", "source_timestamp_ms")


@pytest.mark.parametrize("columns,keys,message", [
    (LISTED, ["id", "missing"], "unit keys not among"),
    ([*LISTED, "dw_created_timestamp_ms"], ["id"], "audit columns"),
    (LISTED, [], "no unit keys"),
    ([], ["id"], "no listed columns"),
])
def test_bad_descriptions_are_rejected_before_any_job(columns, keys, message):
    with pytest.raises(SpecError, match=message):
        MergeSpec(name="t", columns=columns, keys=keys)


def test_every_column_a_key_leaves_nothing_to_update():
    spec = MergeSpec(name="t", columns=["id", "op"], keys=["id", "op"])
    assert spec.update_columns == ()


def test_stamp_rounds_half_up_in_any_session_zone(spark):
    now = datetime(2024, 1, 1, 0, 0, 0, 123789, tzinfo=timezone.utc)
    assert stamp_text(now) == "2024-01-01 00:00:00.124"
    assert stamp_text(datetime(2024, 1, 1, 0, 0, 0, 123499)) == "2024-01-01 00:00:00.123"
    assert stamp_text(datetime(2024, 1, 1, 23, 59, 59, 999600)) == "2024-01-02 00:00:00.000"
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        value = spark.range(1).select(stamp_literal(now).alias("s")).first()["s"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert value == datetime(2024, 1, 1, 0, 0, 0, 124000)


def test_payload_named_rn_and_unlisted_columns(spark):
    # Made-up rows: a payload column called rn and an unlisted destination column.
    destination = spark.createDataFrame(
        [(1, 1, 5, "+I", 100, "kept", None)],
        "id long, client_id long, rn int, op string, source_timestamp_ms long, "
        "extra string, dw_last_modified_timestamp_ms timestamp_ntz")
    staging = spark.createDataFrame(
        [(1, 1, 9, "+U", 200), (2, 1, 7, "+I", 200)],
        "id long, client_id long, rn int, op string, source_timestamp_ms long") \
        .withColumn("dw_created_timestamp_ms", F.lit(None).cast("timestamp_ntz"))
    spec = MergeSpec(name="t", columns=["id", "client_id", "rn", "op", "source_timestamp_ms"],
                     keys=["id", "client_id"])
    rows = {r["id"]: r for r in apply_changes(destination, staging, spec).destination.collect()}
    assert rows[1]["rn"] == 9 and rows[1]["extra"] == "kept"
    assert rows[2]["rn"] == 7 and rows[2]["extra"] is None


def test_nested_payloads_are_copied_unchanged(spark):
    # Made-up rows with decimal, binary, array, map and struct payloads.
    schema = ("id long, client_id long, d decimal(12,3), b binary, a array<int>, "
              "m map<string,int>, s struct<x:int,y:string>, op string, source_timestamp_ms long")
    staging = spark.createDataFrame(
        [(1, 1, "1.250", bytearray(b"\x00\x01"), [1, 2], {"k": 1}, (3, "z"), "+I", 10),
         (None, 1, "2.000", None, [], {}, None, "+I", 11)],
        schema.replace("d decimal(12,3)", "d string")).selectExpr(
        "id", "client_id", "CAST(d AS decimal(12,3)) AS d", "b", "a", "m", "s", "op",
        "source_timestamp_ms")
    destination = spark.createDataFrame(
        [], schema + ", dw_last_modified_timestamp_ms timestamp_ntz")
    spec = MergeSpec(name="t", columns=[f.name for f in staging.schema.fields],
                     keys=["id", "client_id"])
    staged = staging.withColumn("dw_created_timestamp_ms", F.lit(None).cast("timestamp_ntz"))
    out = apply_changes(destination, staged, spec, strategy="shuffle").destination
    assert sorted(out.drop("dw_last_modified_timestamp_ms").collect(), key=str) == \
        sorted(staging.collect(), key=str)
