"""File readers: daily CSVs and GeoJSON features read back exactly what was written."""

import pytest
from pyspark.sql import functions as F

from gridpulse.sources.files import read_activity_csv, read_grid_geojson
from gridpulse.sources.store import filesystem_path
from gridpulse.sources.tables import read_table


def _same_rows(a, b):
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0
    assert b.exceptAll(a).count() == 0


def _stage_daily_files(spark, raw, folder):
    """Write one CSV per source file, named as in the raw zone."""
    staged = f"{folder}/staged"
    (
        raw.write.partitionBy("source_file")
        .option("header", True)
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
        .csv(staged)
    )
    fs, root = filesystem_path(spark, staged)
    jvm = spark.sparkContext._jvm
    for part_dir in fs.listStatus(root):
        name = part_dir.getPath().getName()
        if not name.startswith("source_file="):
            continue
        parts = [st.getPath() for st in fs.listStatus(part_dir.getPath()) if st.getPath().getName().endswith(".csv")]
        assert len(parts) >= 1
        for i, part in enumerate(parts):
            target = name.split("=", 1)[1]
            if len(parts) > 1:
                target = target.replace(".csv", f"~{i}.csv")
            fs.rename(part, jvm.org.apache.hadoop.fs.Path(f"{folder}/{target}"))
    return folder


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_daily_csv_round_trip(spark, scratch, request, which):
    root = request.getfixturevalue(which)
    raw = read_table(spark, root, "activity_raw")
    # A source file split over several parts gets "~i" names; compare by the name written.
    folder = _stage_daily_files(spark, raw, scratch)
    back = read_activity_csv(spark, folder)
    got = back.withColumn("source_file", F.regexp_replace("source_file", r"~\d+\.csv$", ".csv"))
    _same_rows(got.select(*raw.columns), raw)


def test_daily_csv_given_files_and_missing(spark, scratch, sf0001):
    raw = read_table(spark, sf0001, "activity_raw")
    folder = _stage_daily_files(spark, raw, scratch)
    one = raw.select(F.min("source_file")).first()[0]
    back = read_activity_csv(spark, folder, files=[one, "sms-call-internet-xx-1999-01-01.csv"])
    assert back.select("source_file").distinct().count() >= 1
    assert back.count() == raw.where(F.col("source_file") == one).count()
    with pytest.raises(FileNotFoundError):
        read_activity_csv(spark, f"{scratch}/empty")


def test_daily_csv_rejects_reordered_header(spark, scratch):
    # Made-up file whose columns are in another order than the contract.
    path = f"{scratch}/sms-call-internet-zz-2026-03-02.csv"
    with open(path.replace("file:", ""), "w") as fh:
        fh.write("CellID,datetime,countrycode,smsin,smsout,callin,callout,internet\n")
        fh.write("7,2026-03-02 00:00:00,39,1.0,2.0,3.0,4.0,5.0\n")
    with pytest.raises(Exception, match="(?i)header|schema"):
        read_activity_csv(spark, scratch).collect()


def test_geojson_collection_and_lines(spark, scratch, sf0001):
    gf = read_table(spark, sf0001, "grid_features")
    doc = gf.agg(F.collect_list(F.struct(*gf.columns)).alias("features")).select(
        F.lit("FeatureCollection").alias("type"), "features"
    )
    doc.coalesce(1).write.json(f"{scratch}/collection")
    _same_rows(read_grid_geojson(spark, f"{scratch}/collection"), gf)
    gf.write.json(f"{scratch}/lines")
    _same_rows(read_grid_geojson(spark, f"{scratch}/lines", multi_line=False), gf)
