"""Readers and writers for the raw zone's files: daily CSVs, GeoJSON cell polygons, JDBC tables.

These are the entry points for data that does not yet sit in Parquet.  Every
reader returns the same columns as the matching Parquet table, so a job can
start from either.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridpulse.operators.clean import RAW_SCHEMA_DDL
from gridpulse.sources.store import filesystem_path

#: Daily activity files of the raw zone.
DAILY_FILE_GLOB = "sms-call-internet-*.csv"

#: Columns of a daily activity file, in file order (the header line).
CSV_SCHEMA_DDL = RAW_SCHEMA_DDL.rsplit(",", 1)[0]

#: Schema of one GeoJSON cell feature, as in the ``grid_features`` table.
FEATURE_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("type", T.StringType()),
        T.StructField("properties", T.StructType([T.StructField("cellId", T.IntegerType())])),
        T.StructField(
            "geometry",
            T.StructType(
                [
                    T.StructField("type", T.StringType()),
                    T.StructField("coordinates", T.ArrayType(T.ArrayType(T.ArrayType(T.DoubleType())))),
                ]
            ),
        ),
    ]
)

#: Schema of a GeoJSON FeatureCollection document.
COLLECTION_SCHEMA = T.StructType(
    [T.StructField("type", T.StringType()), T.StructField("features", T.ArrayType(FEATURE_SCHEMA))]
)


def file_date() -> Column:
    """Date in a daily file name (``...-yyyy-MM-dd.csv``), NULL for any other name."""
    return F.regexp_extract("source_file", r"(\d{4}-\d{2}-\d{2})\.csv$", 1).try_cast("date")


def _matching_files(spark: SparkSession, path: str, glob: str) -> list[str]:
    fs, p = filesystem_path(spark, f"{path.rstrip('/')}/{glob}")
    found = fs.globStatus(p)
    return [] if found is None else [st.getPath().toString() for st in found if st.isFile()]


def read_activity_csv(spark: SparkSession, path: str, files: list[str] | None = None) -> DataFrame:
    """Daily activity CSVs below ``path`` (or just the given file names) with the source file name.

    The schema is fixed, not inferred, and the header line is checked against
    it by name (``enforceSchema`` off), so a file whose columns are in another
    order fails instead of loading values into the wrong columns.  Files are
    split by the CSV source like any other input; only the file listing runs
    on the driver.  Raises ``FileNotFoundError`` when nothing matches.
    """
    root = path.rstrip("/")
    if files is None:
        targets = _matching_files(spark, root, DAILY_FILE_GLOB)
    else:
        targets = [f if "/" in f else f"{root}/{f}" for f in files]
        fs, _ = filesystem_path(spark, root)
        jvm = spark.sparkContext._jvm
        targets = [t for t in targets if fs.exists(jvm.org.apache.hadoop.fs.Path(t))]
    if not targets:
        raise FileNotFoundError(f"no daily activity files under {root}")
    rows = (
        spark.read.schema(CSV_SCHEMA_DDL)
        .option("header", True)
        .option("enforceSchema", False)
        .option("mode", "FAILFAST")
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
        .csv(targets)
    )
    return rows.withColumn("source_file", F.col("_metadata.file_name"))


def read_grid_geojson(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """Cell features of GeoJSON files, one row per feature, as in the ``grid_features`` table.

    ``multi_line`` reads FeatureCollection documents; each document is parsed
    by one task, so a very large grid should be delivered as line-delimited
    features (``multi_line=False``), which the JSON source splits across tasks.
    """
    if not multi_line:
        return spark.read.schema(FEATURE_SCHEMA).json(path)
    doc = spark.read.schema(COLLECTION_SCHEMA).option("multiLine", True).json(path)
    return doc.select(F.inline("features"))


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    partition_column: str | None = None,
    lower_bound=None,
    upper_bound=None,
    num_partitions: int = 8,
    properties: dict | None = None,
) -> DataFrame:
    """A warehouse table over JDBC, read in ``num_partitions`` parallel ranges of a numeric key."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column is not None:
        if lower_bound is None or upper_bound is None:
            raise ValueError("a partitioned JDBC read needs lower_bound and upper_bound")
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions))
        )
    return reader.load()


def write_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    mode: str = "append",
    batch_size: int = 10_000,
    num_partitions: int = 8,
    properties: dict | None = None,
) -> None:
    """Write to a warehouse table over JDBC in batches, with at most ``num_partitions`` connections."""
    writer = (
        df.write.format("jdbc")
        .mode(mode)
        .option("url", url)
        .option("dbtable", table)
        .option("batchsize", str(batch_size))
        .option("numPartitions", str(num_partitions))
    )
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.save()
