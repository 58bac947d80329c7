"""Zones, incidents and outages on small made-up rows, and against reference SQL."""

import datetime as dt

import pytest

from gridpulse.operators import alerts, zones
from gridpulse.plans import anomaly as a
from gridpulse.plans.common import cell_hour_table
from tests.conftest import data_root
from tests.oracle import assert_matches, connect

CASES = [
    (a.anomaly_zones, a.ANOMALY_ZONES_SQL, ["feature_timestamp", "zone_id"]),
    (a.alert_incidents, a.ALERT_INCIDENTS_SQL, ["grid_id", "start_hour"]),
    (a.top_alerted_grids, a.TOP_ALERTED_GRIDS_SQL, ["rank"]),
    (a.cell_outages, a.CELL_OUTAGES_SQL, ["grid_id", "start_hour"]),
]


@pytest.mark.parametrize("fn,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, fn, sql, key, folder):
    root = f"{data_root()}/{folder}"
    assert_matches(fn(spark, root), connect(root), sql, key=key, rel=1e-8)


def hour(h, day=2):
    return dt.datetime(2026, 3, day, h)


def high(spark, cells):
    """Scores of made-up cells: ``(hour, cell)``, the cell id as its activity."""
    return spark.createDataFrame(
        [(hour(h), c, float(c), float(h), "HIGH") for h, c in cells],
        "feature_timestamp timestamp_ntz, grid_id int, current_value double, anomaly_score double, direction string",
    )


def test_zone_winds_through_lattice_rows_but_not_around_their_ends(spark):
    # 1-2, up to 102, on to 104, down to 4 is one zone; 100 and 101 lie at opposite ends of two rows.
    snake = [1, 2, 102, 103, 104, 4]
    found = zones.anomaly_zones(high(spark, [(7, c) for c in snake] + [(7, 100), (7, 301)] + [(8, 1), (8, 3)]))
    got = {(r.feature_timestamp.hour, r.zone_id): (r.cells, r.total_activity) for r in found.collect()}
    # 101 is missing, so 1 reaches the row above through 102 only.
    assert got == {(7, 1): (6, 316.0), (7, 100): (1, 100.0), (7, 301): (1, 301.0), (8, 1): (1, 1.0), (8, 3): (1, 3.0)}


def test_long_spiral_is_one_zone(spark):
    # Every second row is full and joined at alternating ends, which makes the longest possible path.
    cells = [row * 100 + c + 1 for row in range(0, 9, 2) for c in range(100)]
    joints = [row * 100 + (100 if row % 4 == 1 else 1) for row in range(1, 9, 2)]
    [zone] = zones.anomaly_zones(high(spark, [(1, c) for c in cells + joints])).collect()
    assert (zone.zone_id, zone.cells) == (1, len(cells) + len(joints))


def test_no_high_score_gives_no_zone(spark):
    assert zones.anomaly_zones(high(spark, []).where("grid_id > 0")).count() == 0


def test_incident_crosses_midnight_and_ends_with_a_missing_hour(spark):
    rows = [
        (1, hour(23), "HIGH_ACTIVITY", 5.0), (1, hour(23), "ACTIVITY_SPIKE", 5.0), (1, hour(0, 3), "HIGH_ACTIVITY", 9.0),
        (1, hour(2, 3), "ACTIVITY_DROP", 1.0), (2, hour(0, 3), "ACTIVITY_DROP", 2.0),
    ]
    found = alerts.alert_incidents(
        spark.createDataFrame(rows, "grid_id int, timestamp timestamp_ntz, alert_type string, current_activity double")
    )
    got = sorted(tuple(r) for r in found.collect())
    assert got == [
        (1, hour(23), hour(0, 3), 2, 3, ["ACTIVITY_SPIKE", "HIGH_ACTIVITY"], 9.0),
        (1, hour(2, 3), hour(2, 3), 1, 1, ["ACTIVITY_DROP"], 1.0),
        (2, hour(0, 3), hour(0, 3), 1, 1, ["ACTIVITY_DROP"], 2.0),
    ]


def test_incidents_hold_every_alert_once(spark, sf001):
    found = alerts.rule_alerts(cell_hour_table(spark, sf001)).checkpoint()
    assert alerts.alert_incidents(found).agg({"alerts": "sum"}).first()[0] == found.count()


def test_outage_covers_missing_rows_and_the_ends_of_the_span(spark):
    # Made-up days 2 to 4: cell 1 is always active; cell 2 misses rows from 22:00 of day 2 to 01:00 of day 4.
    rows = [(1, hour(h, d), h, 10.0) for d in (2, 3, 4) for h in range(24)]
    rows += [(2, hour(h, 2), h, 4.0) for h in range(22)] + [(2, hour(h, 4), h, 4.0) for h in range(2, 20)]
    rows += [(2, hour(20, 4), 20, 0.0)]
    h = spark.createDataFrame(rows, "grid_id int, timestamp timestamp_ntz, hour int, total_activity double")
    got = sorted(tuple(r) for r in zones.cell_outages(h).collect())
    # Hours 22 and 23 have no baseline; hour 20 has the median of 4 and 0.
    assert [g[:4] for g in got] == [(2, hour(22), hour(1, 4), 28), (2, hour(20, 4), hour(23, 4), 4)]
    assert got[0][4] == pytest.approx(20 * 4.0 + 2.0 + 4.0 + 2 * 4.0)
    assert got[1][4] == pytest.approx(2.0 + 4.0)
    assert [g[5:] for g in got] == [(1, False), (1, True)]
