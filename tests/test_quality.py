"""Data-quality reports against reference SQL, and the kept + rejected invariant."""

import pytest
from gridpulse.operators import quality
from gridpulse.plans import quality as q
from tests.conftest import data_root
from tests.oracle import assert_matches, connect

CASES = [
    (q.quality_profile, q.QUALITY_PROFILE_SQL, ["column_name"]),
    (q.dataset_profile, q.DATASET_PROFILE_SQL, None),
    (q.cadence_check, q.CADENCE_CHECK_SQL, ["step_seconds"]),
    (q.fan_in_histogram, q.FAN_IN_HISTOGRAM_SQL, ["rows_per_cell_hour"]),
    (q.quarantined_rows, q.QUARANTINED_ROWS_SQL, None),
    (q.load_health_status, q.LOAD_HEALTH_STATUS_SQL, None),
    (q.grain_check, q.GRAIN_CHECK_SQL, None),
    (q.rollup_invariants, q.ROLLUP_INVARIANTS_SQL, None),
]


@pytest.mark.parametrize("fn,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, fn, sql, key, folder):
    root = f"{data_root()}/{folder}"
    assert_matches(fn(spark, root), connect(root), sql, key=key)


def test_approx_profile_within_five_percent(spark, odd):
    exact = connect(odd).execute(
        "SELECT count(DISTINCT source_file), count(DISTINCT CellID), count(DISTINCT countrycode), "
        "count(DISTINCT datetime) FROM activity_raw"
    ).fetchall()[0]
    row = q.approx_dataset_profile(spark, odd).collect()[0]
    for got, want in zip(
        [row.distinct_files, row.distinct_cells, row.distinct_country_codes, row.distinct_hours], exact
    ):
        assert abs(got - want) <= 0.05 * want


def test_kept_plus_rejected_equals_input(spark, odd):
    from gridpulse.operators.clean import quarantine
    from gridpulse.plans.common import raw

    source = raw(spark, odd)
    kept, rejected = quarantine(source)
    assert kept.count() + rejected.count() == source.count()
    assert rejected.count() == q.quarantined_rows(spark, odd).count()


def test_grain_check_samples_smallest_duplicated_keys(spark):
    rows = [(k % 9, 1) for k in range(40)] + [(100, 2), (100, 2), (101, 3)]
    df = spark.createDataFrame(rows, "a int, b int")
    out = quality.grain_check(df, ["a", "b"], samples=3).collect()[0]
    assert out.rows == 43
    assert out.duplicated_keys == 10
    assert [tuple(k) for k in out.samples] == [(0, 1), (1, 1), (2, 1)]
    assert out.status == "FAIL"
    clean = quality.grain_check(spark.createDataFrame([(1, 1), (2, 1)], "a int, b int"), ["a", "b"]).collect()[0]
    assert clean.duplicated_keys == 0 and list(clean.samples) == [] and clean.status == "PASS"
