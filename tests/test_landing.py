"""Landing files judged by volume, re-deliveries, totals and empty rejected files, on made-up rows."""

import datetime as dt

import pytest

from gridpulse.operators.clean import RAW_SCHEMA_DDL
from gridpulse.plans import etl

ARRIVED = dt.datetime(2026, 3, 20, 12)
HEADER = "datetime,CellID,countrycode,smsin,smsout,callin,callout,internet"


def landed(spark, files: dict):
    """File listing and lines of ``{name: data lines}``."""
    listing = [(name, len(lines), ARRIVED) for name, lines in files.items()]
    text = [(name, i + 1, line) for name, lines in files.items() for i, line in enumerate([HEADER, *lines])]
    return (
        spark.createDataFrame(listing, "file_name string, size_bytes bigint, modified_at timestamp_ntz"),
        spark.createDataFrame(text, "file_name string, line_no int, line string"),
    )


def logged(spark, rows):
    return spark.createDataFrame(
        [(name, status, n, dt.datetime(2026, 3, 1 + at)) for name, status, n, at in rows],
        "filename string, status string, row_count bigint, processed_at timestamp_ntz",
    )


def lines(n, cell="5", time="2026-03-10 01:00:00"):
    return [f"{time},{cell},39,1,1,1,1,1"] * n


def test_gate_stores_empty_rejected_files_and_totals_add_up(spark, sf001, scratch):
    verdicts = etl.landing_gate(spark, sf001, scratch)
    rejected = {r.file_name for r in verdicts.where("status = 'INVALID'").collect()}
    zone = spark.read.parquet(f"{scratch}/zones/rejected")
    assert {r.file_name for r in zone.select("file_name").distinct().collect()} == rejected
    assert [(r.file_name[-14:], r["count"]) for r in zone.where("line IS NULL").groupBy("file_name").count().collect()] == [("2026-03-13.csv", 1)]
    [totals] = etl.landing_totals(spark, sf001).collect()
    assert (totals.detected, totals.valid, totals.rejected, totals.new_valid) == (8, 3, 5, 2)


def test_volume_gate_keeps_rejected_files_and_verdicts(spark, sf001, scratch):
    verdicts = etl.landing_volume_gate(spark, sf001, scratch)
    rejected = {r.file_name for r in verdicts.where("NOT accepted").collect()}
    assert {r.file_name for r in spark.read.parquet(f"{scratch}/rejected").select("file_name").distinct().collect()} == rejected
    log = {r.filename: (r.status, r.reason) for r in spark.read.parquet(f"{scratch}/volume_log").collect()}
    assert log == {r.file_name: ("VALID" if r.accepted else "INVALID", r.failure) for r in verdicts.collect()}


def raw(spark, rows):
    full = [(dt.datetime(2026, 3, 6, hour), cell, code, *measures, "f.csv") for hour, cell, code, *measures in rows]
    return spark.createDataFrame(full, RAW_SCHEMA_DDL)
