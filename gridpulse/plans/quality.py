"""Data-quality reports over a table folder, with reference statements (DuckDB)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridpulse.operators import clean, quality
from gridpulse.plans.common import cell_hour_table, raw, with_views
from gridpulse.sources.tables import read_table


def quality_profile(spark: SparkSession, root: str) -> DataFrame:
    """Null, NaN, infinite and negative counts per raw column and exact repeated rows."""
    return quality.quality_profile(raw(spark, root))


def dataset_profile(spark: SparkSession, root: str) -> DataFrame:
    """Volume, distinct counts and ranges of the raw activity set."""
    return quality.dataset_profile(raw(spark, root))


def approx_dataset_profile(spark: SparkSession, root: str) -> DataFrame:
    """The raw profile with approximate distinct counts."""
    return quality.approx_dataset_profile(raw(spark, root))


def cadence_check(spark: SparkSession, root: str) -> DataFrame:
    """Histogram of steps between distinct raw timestamps."""
    return quality.cadence_check(raw(spark, root))


def fan_in_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Histogram of raw rows per cell and timestamp."""
    return quality.fan_in_histogram(raw(spark, root))


def quarantined_rows(spark: SparkSession, root: str) -> DataFrame:
    """The raw rows the cleaning step rejects, with a reason."""
    return clean.quarantined_rows(raw(spark, root))


def load_health_status(spark: SparkSession, root: str) -> DataFrame:
    """Data freshness and load health in one row."""
    return quality.load_health_status(cell_hour_table(spark, root), read_table(spark, root, "ingestion_log"))


def grain_check(spark: SparkSession, root: str) -> DataFrame:
    """Uniqueness of (grid_id, timestamp) in the cell-hour table: rows, repeated keys, examples, PASS or FAIL."""
    return quality.grain_check(cell_hour_table(spark, root), ["grid_id", "timestamp"])


def rollup_invariants(spark: SparkSession, root: str) -> DataFrame:
    """Rollup checks: fewer cell-hours than kept raw rows, at most dates x 24 x cells, no country code."""
    kept, _ = clean.quarantine(raw(spark, root))
    return quality.rollup_invariants(kept.count(), cell_hour_table(spark, root))


_RAW_DOUBLES = ("smsin", "smsout", "callin", "callout", "internet")
_RAW_OTHERS = ("datetime", "CellID", "countrycode", "source_file")


def _profile_row(c: str) -> str:
    if c in _RAW_DOUBLES:
        extra = (
            f"count(*) FILTER (WHERE isnan({c})) AS nan_count, "
            f"count(*) FILTER (WHERE isinf({c})) AS infinite_count, "
            f"count(*) FILTER (WHERE {c} < 0 AND NOT isnan({c})) AS negative_count"
        )
    else:
        extra = "NULL::BIGINT AS nan_count, NULL::BIGINT AS infinite_count, NULL::BIGINT AS negative_count"
    return f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_count, {extra} FROM activity_raw"


QUALITY_PROFILE_SQL = f"""
WITH per_col AS ({' UNION ALL '.join(_profile_row(c) for c in ("datetime", "CellID", "countrycode", *_RAW_DOUBLES, "source_file"))}),
dup AS (SELECT (SELECT count(*) FROM activity_raw) - (SELECT count(*) FROM (SELECT DISTINCT * FROM activity_raw)) AS d)
SELECT column_name, null_count, nan_count, infinite_count, negative_count,
       (SELECT d FROM dup) AS duplicate_rows, (SELECT sum(null_count) FROM per_col)::BIGINT AS total_nulls
FROM per_col
"""

DATASET_PROFILE_SQL = """
SELECT count(*) AS row_count,
       count(DISTINCT source_file) + max(CASE WHEN source_file IS NULL THEN 1 ELSE 0 END) AS distinct_files,
       count(DISTINCT CellID) + max(CASE WHEN CellID IS NULL THEN 1 ELSE 0 END) AS distinct_cells,
       count(DISTINCT countrycode) + max(CASE WHEN countrycode IS NULL THEN 1 ELSE 0 END) AS distinct_country_codes,
       count(DISTINCT datetime) + max(CASE WHEN datetime IS NULL THEN 1 ELSE 0 END) AS distinct_hours,
       min(CellID) AS min_cell_id, max(CellID) AS max_cell_id, min(datetime) AS min_datetime,
       max(datetime) AS max_datetime,
       count(*) FILTER (WHERE source_file IS NULL OR trim(source_file) = '') AS rows_without_lineage
FROM activity_raw
"""

CADENCE_CHECK_SQL = """
WITH s AS (SELECT DISTINCT datetime FROM activity_raw WHERE datetime IS NOT NULL),
st AS (SELECT epoch(lead(datetime) OVER (ORDER BY datetime)) - epoch(datetime) AS step FROM s),
hist AS (SELECT CAST(step AS BIGINT) AS step_seconds, count(*) AS occurrences FROM st WHERE step IS NOT NULL GROUP BY 1)
SELECT step_seconds, occurrences, row_number() OVER (ORDER BY occurrences DESC, step_seconds) = 1 AS is_mode,
       bool_and(step_seconds = 3600) OVER () AS all_hourly FROM hist
"""

FAN_IN_HISTOGRAM_SQL = """
WITH k AS (SELECT CellID, datetime, count(*) AS c FROM activity_raw
           WHERE CellID IS NOT NULL AND datetime IS NOT NULL GROUP BY 1, 2)
SELECT c AS rows_per_cell_hour, count(*) AS cell_hours FROM k GROUP BY 1
"""

QUARANTINED_ROWS_SQL = """
SELECT datetime, CellID, countrycode, smsin, smsout, callin, callout, internet, source_file,
       CASE WHEN CellID IS NULL THEN 'NULL_CELL' WHEN datetime IS NULL THEN 'NULL_TIME' ELSE 'NEGATIVE_MEASURE' END AS reason
FROM activity_raw
WHERE CellID IS NULL OR datetime IS NULL OR coalesce(smsin < 0, false) OR coalesce(smsout < 0, false)
   OR coalesce(callin < 0, false) OR coalesce(callout < 0, false) OR coalesce(internet < 0, false)
"""

LOAD_HEALTH_STATUS_SQL = with_views(
    """, f AS (SELECT max(timestamp) AS latest_hour, count(*) AS fact_rows FROM h),
l AS (SELECT count(*) FILTER (WHERE upper(trim(status)) = 'VALID') AS valid_loads,
             count(*) FILTER (WHERE upper(trim(status)) = 'INVALID') AS invalid_loads,
             count(DISTINCT CASE WHEN upper(trim(status)) = 'INVALID' THEN filename END) AS rejected_files
      FROM ingestion_log)
SELECT latest_hour, fact_rows, valid_loads, invalid_loads, rejected_files,
       CASE WHEN fact_rows = 0 THEN 'UNHEALTHY' WHEN invalid_loads > 0 THEN 'DEGRADED' ELSE 'HEALTHY' END AS status
FROM f, l"""
)

GRAIN_CHECK_SQL = with_views(
    """, k AS (SELECT grid_id, timestamp, count(*) AS n FROM h GROUP BY 1, 2)
SELECT sum(n) AS rows, count(*) FILTER (WHERE n > 1) AS duplicated_keys,
       coalesce((list({'grid_id': grid_id, 'timestamp': timestamp} ORDER BY grid_id, timestamp)
                 FILTER (WHERE n > 1))[1:5], []) AS samples,
       CASE WHEN count(*) FILTER (WHERE n > 1) = 0 THEN 'PASS' ELSE 'FAIL' END AS status
FROM k"""
)

ROLLUP_INVARIANTS_SQL = with_views(
    """, i AS (
  SELECT count(*) AS input_rows FROM activity_raw
  WHERE CellID IS NOT NULL AND datetime IS NOT NULL
    AND NOT (coalesce(smsin < 0, false) OR coalesce(smsout < 0, false) OR coalesce(callin < 0, false)
             OR coalesce(callout < 0, false) OR coalesce(internet < 0, false))
), o AS (SELECT count(*) AS output_rows, count(DISTINCT date) AS dates, count(DISTINCT grid_id) AS cells FROM h)
SELECT input_rows, output_rows, dates, cells, output_rows < input_rows AS shrinks,
       output_rows <= dates * 24 * cells AS within_bound, true AS no_country_code
FROM i, o"""
)
