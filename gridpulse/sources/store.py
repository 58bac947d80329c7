"""Parquet table stores: partitioned writes, keyed merges and single-file CSV export.

Tables are folders of Parquet files.  Merges never read and overwrite the same
files in one job: the merged rows are first written to a staging folder made
by this run, then copied over the touched partitions with dynamic partition
overwrite, and the staging folder is removed.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MERGE_MODES = ("upsert", "ignore", "replace", "once")


def filesystem_path(spark: SparkSession, path: str):
    """The Hadoop file system serving ``path`` and the path as a Hadoop ``Path``."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = filesystem_path(spark, path)
    return bool(fs.exists(p))


def table_exists(spark: SparkSession, path: str) -> bool:
    """A folder with a committed Parquet write.

    A plain write leaves a ``_SUCCESS`` marker; a dynamic partition overwrite
    leaves none, so committed ``key=value`` partition folders count as well.
    """
    root = path.rstrip("/")
    if path_exists(spark, f"{root}/_SUCCESS"):
        return True
    if not path_exists(spark, root):
        return False
    fs, p = filesystem_path(spark, root)
    return any(st.isDirectory() and "=" in st.getPath().getName() for st in fs.listStatus(p))


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this run created (staging only)."""
    fs, p = filesystem_path(spark, path)
    fs.delete(p, True)


def write_partitioned(df: DataFrame, path: str, partition_by: str | None = "date", incremental: bool = True) -> None:
    """Write Parquet partitioned by ``partition_by``.

    Incremental mode replaces only the partitions present in ``df``
    (dynamic partition overwrite); otherwise the whole table is replaced.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        # Rows of one partition value meet before the write; adaptive execution splits large values and merges small ones.
        writer = df.hint("rebalance", partition_by).write.mode("overwrite").partitionBy(partition_by)
    mode = "dynamic" if incremental and partition_by else "static"
    writer.option("partitionOverwriteMode", mode).parquet(path)


def replace_partitions(spark: SparkSession, rows: DataFrame, path: str, partition_by: str, values: list) -> None:
    """Make ``rows`` the whole content of the named partitions of the table at ``path``.

    Unlike a keyed merge this also removes: a stored row that ``rows`` no longer
    has disappears, and a value without rows leaves an empty partition.  Rows
    of other values are ignored, and the other partitions stay as they are.
    ``values`` are few (dates).  Running the same replacement again changes
    nothing, so a stopped run is mended by a rerun.
    """
    wanted = sorted(set(values))
    if not wanted:
        return
    mine = rows.where(F.col(partition_by).isin(wanted))
    present = {r[0] for r in mine.select(partition_by).distinct().collect()}
    if present:
        write_partitioned(mine, path, partition_by, incremental=True)
    for value in wanted:
        if value not in present and path_exists(spark, f"{path}/{partition_by}={value}"):
            # Dynamic overwrite leaves partitions without new rows alone, so these are overwritten by name.
            rows.drop(partition_by).limit(0).write.mode("overwrite").parquet(f"{path}/{partition_by}={value}")


def write_release(df: DataFrame, path: str) -> int:
    """Store a small table as the next release below ``path``; returns its number.

    Earlier releases stay.  Spark puts the ``_SUCCESS`` marker last, and
    :func:`read_release` takes the newest release that has one, so readers move
    from the old table to the new one in a single step.  Two writers cannot
    make the same release: the second one fails because its folder exists.
    """
    number = (latest_release(df.sparkSession, path) or 0) + 1
    df.coalesce(1).write.mode("errorifexists").parquet(f"{path}/release-{number:06d}")
    return number


def latest_release(spark: SparkSession, path: str) -> int | None:
    """Number of the newest complete release below ``path``, or None."""
    if not path_exists(spark, path):
        return None
    fs, p = filesystem_path(spark, path)
    found = [s.getPath().getName() for s in fs.listStatus(p) if s.getPath().getName().startswith("release-")]
    done = [int(name.removeprefix("release-")) for name in found if path_exists(spark, f"{path}/{name}/_SUCCESS")]
    return max(done, default=None)


def read_release(spark: SparkSession, path: str) -> DataFrame:
    """The newest complete release below ``path``."""
    number = latest_release(spark, path)
    if number is None:
        raise FileNotFoundError(f"no release below {path}")
    return spark.read.parquet(f"{path}/release-{number:06d}")


def without_keys_of(rows: DataFrame, other: DataFrame, keys: list[str]) -> DataFrame:
    """``rows`` whose key is not in ``other``; NULL key parts match each other (``<=>``)."""
    right = other.select(*[F.col(k).alias(f"_key_{k}") for k in keys]).distinct()
    cond = reduce(lambda a, b: a & b, [rows[k].eqNullSafe(right[f"_key_{k}"]) for k in keys])
    return rows.join(right, cond, "left_anti")


def merge_table(
    spark: SparkSession,
    new: DataFrame,
    path: str,
    keys: list[str],
    mode: str = "upsert",
    partition_by: str | None = None,
) -> dict:
    """Keyed load of ``new`` into the Parquet table at ``path``.

    ``upsert``: a new row replaces the stored row of its key.  ``ignore``: a
    stored row wins, only new keys are added.  ``replace``: full refresh.
    ``once``: load only into an empty table.  With ``partition_by`` (a
    low-cardinality column such as a date), only the partitions that ``new``
    touches are read and rewritten.  ``new`` is computed once: where its
    dates, keys and rows are all needed, it is staged first.  Returns what was written.
    """
    if mode not in MERGE_MODES:
        raise ValueError(f"unknown merge mode {mode!r}; use one of {MERGE_MODES}")
    exists = table_exists(spark, path)
    if mode == "replace" or not exists:
        write_partitioned(new, path, partition_by, incremental=False)
        return {"mode": mode, "written": "all"}
    old = spark.read.parquet(path)
    if mode == "once":
        if old.limit(1).count() > 0:
            return {"mode": mode, "written": "none"}
        write_partitioned(new, path, partition_by, incremental=False)
        return {"mode": mode, "written": "all"}
    if mode == "ignore":
        fresh = without_keys_of(new, old, keys)
        writer = fresh.select(*old.columns).write.mode("append")
        if partition_by:
            writer = writer.partitionBy(partition_by)
        writer.parquet(path)
        return {"mode": mode, "written": "new keys"}
    # upsert: keep stored rows whose key is not in the new batch, add the batch.
    if partition_by and partition_by not in old.columns:
        raise ValueError(f"the table at {path} is not partitioned by {partition_by}")
    staging = f"{path.rstrip('/')}.staging-{uuid.uuid4().hex[:12]}"
    new.write.parquet(f"{staging}/new")
    new = spark.read.schema(new.schema).parquet(f"{staging}/new")
    if partition_by:
        # The partition values a batch touches are few (the dates it covers);
        # as literals they prune the stored table to those partitions.
        touched = [r[0] for r in new.select(partition_by).distinct().collect()]
        keep = F.col(partition_by).isin([v for v in touched if v is not None])
        if any(v is None for v in touched):
            keep = keep | F.col(partition_by).isNull()
        old = old.where(keep)
    kept = without_keys_of(old, new, keys)
    merged = kept.unionByName(new.select(*old.columns))
    merged.write.parquet(f"{staging}/merged")
    staged = spark.read.parquet(f"{staging}/merged")
    write_partitioned(staged.select(*old.columns), path, partition_by, incremental=bool(partition_by))
    remove_own_folder(spark, staging)
    return {"mode": mode, "written": "touched partitions" if partition_by else "all"}


def export_csv(df: DataFrame, path: str) -> str:
    """Write ``df`` as one CSV file with a header below ``path``; returns the file's path.

    Tasks write sorted or unsorted parts in parallel.  Their bytes are then
    joined in order, in small buffers, so the size of the output does not
    matter.  An existing file of this name is replaced.
    """
    spark = df.sparkSession
    staging = f"{path.rstrip('/')}.staging-{uuid.uuid4().hex[:12]}"
    df.write.csv(f"{staging}/rows")
    spark.createDataFrame([tuple(df.columns)], ", ".join(f"c{i} string" for i in range(len(df.columns)))).coalesce(1).write.csv(f"{staging}/header")
    fs, target = filesystem_path(spark, f"{path.rstrip('/')}/part-00000.csv")
    joined = filesystem_path(spark, f"{staging}/joined.csv")[1]
    copy, conf = spark.sparkContext._jvm.org.apache.hadoop.io.IOUtils.copyBytes, spark.sparkContext._jsc.hadoopConfiguration()
    out = fs.create(joined, True)
    for part in ("header", "rows"):
        listed = fs.listStatus(filesystem_path(spark, f"{staging}/{part}")[1])
        for file in sorted((f.getPath() for f in listed if f.getPath().getName().startswith("part-")), key=lambda f: f.getName()):
            source = fs.open(file)
            copy(source, out, conf, False)
            source.close()
    out.close()
    # The file takes its name only when it is complete, so a stopped export leaves no half of it.
    fs.mkdirs(target.getParent())
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    overwrite = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    overwrite[0] = hadoop.Options.Rename.OVERWRITE
    hadoop.FileContext.getFileContext(target.toUri(), conf).rename(joined, target, overwrite)
    remove_own_folder(spark, staging)
    return target.toString()
