"""Jobs that replace whole dates of stored tables: publishing checked dates and rebuilding a past one.

Both go through :func:`gridpulse.sources.store.replace_partitions`, which makes
the given rows the whole content of a date, so cell-hours that no longer arise
disappear and every other date stays as it was stored.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpulse.functions.columns import as_timestamp
from gridpulse.operators.quality import date_verdicts
from gridpulse.operators.rollup import CELL_HOUR_COLUMNS, cell_hours
from gridpulse.plans.common import cell_hours_sql, checkpointed, dimension, raw
from gridpulse.plans.etl import fact_activity, load_dimensions, read_cell_table, run_ingest, run_warehouse_load
from gridpulse.session import new_work_dir
from gridpulse.sources.files import file_date
from gridpulse.sources.store import replace_partitions, table_exists, write_partitioned
from gridpulse.sources.tables import read_table


def run_publish(spark: SparkSession, h: DataFrame, features: DataFrame, published: str, log: str) -> DataFrame:
    """Check every date of ``h`` and publish the good ones; returns the verdicts.

    A failing date keeps the rows published for it before, and is appended to
    the table at ``log`` with its reason.
    """
    verdicts = checkpointed(spark, date_verdicts(h, features))
    # One row per date of the table, so the list of good dates is short.
    good = [r["date"] for r in verdicts.where(F.col("reason").isNull()).select("date").collect()]
    replace_partitions(spark, h, published, "date", good)
    failing = verdicts.where(F.col("reason").isNotNull())
    failing.select("date", "reason", "cell_hours", "expected_cell_hours", F.localtimestamp().alias("checked_at")).write.mode(
        "append"
    ).parquet(log)
    return verdicts


def publish_dates(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Merge tonight's accepted files, then publish the dates of the cell-hour table that pass every check.

    ``work`` keeps the ingest state, the ``published`` table (by date) and
    ``publish_log``.  One row per date: its volume, and whether it was published.
    """
    work = work or new_work_dir(spark, "publish")
    run_ingest(spark, root, f"{work}/ingest")
    h = read_cell_table(spark, f"{work}/ingest/cell_hours")
    verdicts = run_publish(spark, h, read_table(spark, root, "grid_features"), f"{work}/published", f"{work}/publish_log")
    return verdicts.select(
        "date", "cell_hours", "expected_cell_hours", "unmatched_cells", F.col("reason").isNull().alias("published")
    )


def run_reprocess_date(spark: SparkSession, source: DataFrame, dim: DataFrame, day: dt.date, table: str, wh: str) -> None:
    """Rebuild ``day`` from all rows of ``source`` that fall on it and replace it in the stored tables.

    The day reaches the scan as a literal ``datetime`` range.  The warehouse
    fact of that day is replaced as well, so both tables lose the same rows.
    """
    start = dt.datetime(day.year, day.month, day.day)
    on_day = (F.col("datetime") >= as_timestamp(start)) & (F.col("datetime") < as_timestamp(start + dt.timedelta(days=1)))
    rebuilt = checkpointed(spark, cell_hours(source.where(on_day)))
    replace_partitions(spark, rebuilt, table, "date", [day])
    if not table_exists(spark, f"{wh}/fact_network_activity"):
        run_warehouse_load(spark, read_cell_table(spark, table), dim, wh)
        return
    # New hours need their dimension rows before the fact refers to them.
    cells = load_dimensions(spark, rebuilt, dim, wh)
    facts = fact_activity(rebuilt).join(cells, "grid_id", "left_semi")
    replace_partitions(spark, facts, f"{wh}/fact_network_activity", "fact_date", [day])


def reprocess_date(spark: SparkSession, root: str, date="2026-03-05", work: str | None = None) -> DataFrame:
    """Rebuild one past date from every raw row, late deliveries included; the whole stored table.

    ``work`` keeps the cell-hour table and the warehouse.  Where it has none
    yet, they are first loaded from the files dated up to ``date``, as the
    nightly job of that date would have left them.
    """
    day = dt.date.fromisoformat(date) if isinstance(date, str) else date
    work = work or new_work_dir(spark, "reprocess")
    table, wh = f"{work}/cell_hours", f"{work}/warehouse"
    source, dim = raw(spark, root), dimension(spark, root)
    if not table_exists(spark, table):
        known = cell_hours(source.where(file_date() <= F.lit(day)))
        write_partitioned(known, table, "date", incremental=False)
        run_warehouse_load(spark, read_cell_table(spark, table), dim, wh)
    run_reprocess_date(spark, source, dim, day, table, wh)
    return read_cell_table(spark, table).select(*CELL_HOUR_COLUMNS)


#: The stored table after rebuilding 2026-03-05 (DuckDB): old rows of other dates, all rows of that date.
REPROCESS_DATE_SQL = rf"""
WITH known AS (
  SELECT * FROM activity_raw
  WHERE try_cast(regexp_extract(source_file, '(\d{{4}}-\d{{2}}-\d{{2}})\.csv$', 1) AS DATE) <= DATE '2026-03-05'
), before AS ({cell_hours_sql("known")}), after AS ({cell_hours_sql()})
SELECT * FROM before WHERE date <> DATE '2026-03-05' UNION ALL SELECT * FROM after WHERE date = DATE '2026-03-05'
"""
