"""Streaming rollup: replayed batches, files after the end of input and a single short file."""

import datetime as dt

from pyspark.sql import functions as F

from gridpulse.operators.clean import RAW_SCHEMA_DDL
from gridpulse.operators.features import ROLLING6_FEATURES, rolling_features_6
from gridpulse.operators.risk import score_with_model
from gridpulse.streaming import alerts, risk, rollup


def day(spark, date: int, hours: range, source: str):
    """Made-up activity of two cells, 400 units an hour each."""
    rows = [
        (dt.datetime(2026, 3, date, hour), cell, 39, 100.0, 100.0, 100.0, 50.0, 50.0, source)
        for hour in hours for cell in (1, 2)
    ]
    return spark.createDataFrame(rows, RAW_SCHEMA_DDL)


def keys(df):
    return sorted((row.grid_id, row.timestamp) for row in df.select("grid_id", "timestamp").collect())


def test_replayed_batch_repeats_no_alert(spark, scratch):
    logic = rollup.StreamRollup(spark, f"{scratch}/state")
    batch = day(spark, 2, range(10), "a")
    logic.process(batch, 0)
    alerts.run_live_alerts(spark, f"{scratch}/state", f"{scratch}/live")
    before = keys(alerts.stored_alerts(spark, f"{scratch}/live"))
    logic.process(batch, 0)
    alerts.run_live_alerts(spark, f"{scratch}/state", f"{scratch}/live")
    assert keys(alerts.stored_alerts(spark, f"{scratch}/live")) == before
    # The newest hour is 09:00, so hours before 06:00 are final.
    assert before == [(cell, dt.datetime(2026, 3, 2, hour)) for cell in (1, 2) for hour in range(6)]


def test_raw_rows_of_a_batch_are_read_once(spark, scratch):
    read = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    raw = day(spark, 2, range(10), "a")
    rollup.StreamRollup(spark, f"{scratch}/state").process(raw.mapInArrow(count, raw.schema), 0)
    assert read.value == 20


def test_file_after_the_end_of_input_emits_new_hours_only(spark, scratch):
    logic = rollup.StreamRollup(spark, f"{scratch}/state")
    logic.process(day(spark, 2, range(10), "a"), 0)
    logic.close()
    logic.close()
    # Hours 8 and 9 were emitted at the end of input, so they are too late now.
    logic.process(day(spark, 2, range(8, 16), "b"), 1)
    logic.close()
    assert keys(rollup.final_cell_hours(spark, f"{scratch}/state")) == [
        (cell, dt.datetime(2026, 3, 2, hour)) for cell in (1, 2) for hour in range(16)
    ]
    assert {row.batch_id: row.late_rows for row in rollup.late_rows(spark, f"{scratch}/state").collect()} == {0: 0, 1: 4}


def test_single_short_file_is_emitted_at_the_end(spark, scratch):
    logic = rollup.StreamRollup(spark, f"{scratch}/state")
    logic.process(day(spark, 2, range(2), "a"), 0)
    logic.close()
    assert len(keys(rollup.final_cell_hours(spark, f"{scratch}/state"))) == 4


def closed_hours(spark, hours: range, cells=(1, 2)):
    """Made-up closed cell-hours with changing activity."""
    rows = [
        (cell, dt.datetime(2026, 3, 2) + dt.timedelta(hours=h), 100.0 + 7 * (h % 5) * cell, 0.25 + h / 100)
        for h in hours for cell in cells
    ]
    return spark.createDataFrame(rows, "grid_id int, timestamp timestamp_ntz, total_activity double, internet_share double")


def model(spark):
    names = list(ROLLING6_FEATURES)
    return spark.createDataFrame(
        [("m1", "active", names, [0.01, 0.02, -0.3, 0.5, 0.04, 1.5], -2.0)],
        "model_version string, status string, features array<string>, coefficients array<double>, intercept double",
    )


def test_live_scores_equal_those_of_the_whole_history(spark, scratch):
    live = risk.LiveRisk(spark, model(spark), scratch)
    pieces = [(range(5), (1, 2)), (range(5, 14), (1, 2)), (range(14, 15), (1,)), (range(15, 40), (1, 2, 3))]
    for batch_id, (hours, cells) in enumerate(pieces):
        live.process(closed_hours(spark, hours, cells), batch_id)
    whole = closed_hours(spark, range(5), (1, 2))
    for hours, cells in pieces[1:]:
        whole = whole.unionByName(closed_hours(spark, hours, cells))
    ready = rolling_features_6(whole).where("row_number >= 12")
    want = {(r.grid_id, r.timestamp): r.risk_score for r in score_with_model(ready, model(spark)).collect()}
    stored = risk.stored_scores(spark, scratch).collect()
    got = {(r.grid_id, r.timestamp): r.risk_score for r in stored}
    assert len(stored) == len(got) == len(want) and got.keys() == want.keys()
    assert all(abs(got[k] - want[k]) < 1e-9 for k in want)


def test_live_scoring_restarts_without_loss_or_repeats(spark, scratch):
    first = risk.LiveRisk(spark, model(spark), scratch)
    first.process(closed_hours(spark, range(20)), 0)
    first.process(closed_hours(spark, range(20, 30)), 1)
    # A restarted stream repeats its last batch before it goes on.
    second = risk.LiveRisk(spark, model(spark), scratch)
    second.process(closed_hours(spark, range(20, 30)), 1)
    second.process(closed_hours(spark, range(30, 35)), 2)
    assert keys(risk.stored_scores(spark, scratch)) == keys(closed_hours(spark, range(11, 35)))


def test_delivery_adds_its_own_files_only(spark, scratch):
    for source in ("a", "b", "c"):
        day(spark, 2, range(3), source).drop("source_file").write.parquet(f"{scratch}/raw/source_file={source}")
    spark.createDataFrame([("b",)], "value string").coalesce(1).write.text(f"{scratch}/incoming")
    rollup.run_rollup(spark, spark.read.parquet(f"{scratch}/raw"), f"{scratch}/incoming", f"{scratch}/state")
    assert {row.batch_id: row.accepted_rows for row in rollup.late_rows(spark, f"{scratch}/state").collect()} == {0: 6}


BACKLOG = {"a": range(10), "b": range(4, 16), "c": range(11, 20)}


def roll_up_backlog(spark, scratch) -> str:
    """The state folder after three made-up files that waited together."""
    for number, (source, hours) in enumerate(BACKLOG.items()):
        day(spark, 2, hours, source).drop("source_file").write.parquet(f"{scratch}/raw/source_file={source}")
        spark.createDataFrame([(source,)], "value string").coalesce(1).write.text(f"{scratch}/incoming/{number}")
    rollup.run_rollup(spark, spark.read.parquet(f"{scratch}/raw"), f"{scratch}/incoming/*", f"{scratch}/state")
    rollup.close_stream(spark, f"{scratch}/state")
    return f"{scratch}/state"


def test_waiting_deliveries_share_a_batch_but_are_judged_one_by_one(spark, scratch):
    state = roll_up_backlog(spark, scratch)
    # The newest hour is 09:00 before b and 15:00 before c, so b's hours before 06:00 and c's 11:00 are late.
    late = rollup.late_rows(spark, state).orderBy("delivery").collect()
    assert [(row.batch_id, row.late_rows, row.accepted_rows) for row in late] == [(0, 0, 20), (0, 4, 20), (0, 2, 16)]
    alone = rollup.StreamRollup(spark, f"{scratch}/alone")
    for batch_id, (source, hours) in enumerate(BACKLOG.items()):
        alone.process(day(spark, 2, hours, source), batch_id)
    alone.close()
    found, wanted = (rollup.final_cell_hours(spark, path) for path in (state, f"{scratch}/alone"))
    assert sorted(found.collect()) == sorted(wanted.collect())


def test_alerts_of_a_backlog(spark, scratch):
    state = roll_up_backlog(spark, scratch)
    assert rollup.late_rows(spark, state).select("batch_id").distinct().count() == 1
    alerts.run_live_alerts(spark, state, f"{scratch}/live")
    assert keys(alerts.stored_alerts(spark, f"{scratch}/live")) == [(cell, dt.datetime(2026, 3, 2, hour)) for cell in (1, 2) for hour in range(20)]


def test_scores_of_a_backlog(spark, scratch):
    state = roll_up_backlog(spark, scratch)
    assert rollup.late_rows(spark, state).select("batch_id").distinct().count() == 1
    risk.run_live_risk(spark, state, model(spark), f"{scratch}/live")
    assert keys(risk.stored_scores(spark, f"{scratch}/live")) == [(cell, dt.datetime(2026, 3, 2, hour)) for cell in (1, 2) for hour in range(11, 20)]


def test_coefficients_are_paired_with_features_once_and_not_for_every_row(spark, capsys):
    features = [F.lit(0.5).alias(name) for name in ROLLING6_FEATURES]
    rows = spark.range(3).select(F.col("id").alias("grid_id"), F.lit(0).alias("timestamp"), *features)
    score_with_model(rows, model(spark)).explain()
    above_join = capsys.readouterr().out.split("BroadcastNestedLoopJoin")
    assert len(above_join) == 2 and "aggregate(" not in above_join[0]
