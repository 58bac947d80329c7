"""Rankings at the latest hour and over all time, against reference SQL."""

import pytest

from gridpulse.plans import rankings
from tests.oracle import assert_matches, connect

CASES = [
    (rankings.hotspots, rankings.HOTSPOTS_SQL, ["rank"]),
    (rankings.threshold_alerts, rankings.THRESHOLD_ALERTS_SQL, ["rank"]),
    (rankings.top_per_severity, rankings.TOP_PER_SEVERITY_SQL, ["source", "severity", "rank"]),
    (rankings.attention_list, rankings.ATTENTION_LIST_SQL, ["rank"]),
    (rankings.map_severity, rankings.MAP_SEVERITY_SQL, ["grid_id"]),
    (rankings.top_grids, rankings.TOP_GRIDS_SQL, ["rank"]),
    (rankings.top_grids_on_date, rankings.TOP_GRIDS_ON_DATE_SQL, ["rank"]),
    (rankings.internet_heavy_windows, rankings.INTERNET_HEAVY_WINDOWS_SQL, ["rank"]),
    (rankings.hotspots_within_radius, rankings.HOTSPOTS_WITHIN_RADIUS_SQL, ["rank"]),
]


@pytest.mark.parametrize("fn,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, fn, sql, key, folder):
    from tests.conftest import data_root

    root = f"{data_root()}/{folder}"
    n = assert_matches(fn(spark, root), connect(root), sql, key=key, json_cols=("geometry",))
    assert n > 0


def test_larger_radius_never_removes_a_cell(spark, sf001):
    found = [{r.grid_id for r in rankings.hotspots_within_radius(spark, sf001, radius_km=km).collect()} for km in (0.5, 2, 30)]
    assert found[0] < found[1] < found[2]
    with pytest.raises(ValueError):
        rankings.hotspots_within_radius(spark, sf001, radius_km=0)
