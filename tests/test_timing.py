"""The pace reports deal their rows out over more tasks as the feeds grow."""

from __future__ import annotations

import pytest

from paddock.plans import timing

REPORTS = {
    "undercuts": lambda laps, stops: timing.undercuts(laps, stops),
    "race_trace": lambda laps, stops: timing.race_trace(laps),
    "stint_pace": lambda laps, stops: timing.stint_pace(laps, stops),
    "lap_summary": lambda laps, stops: timing.lap_summary(laps),
    "pit_stop_summary": lambda laps, stops: timing.pit_stop_summary(stops),
}


@pytest.mark.parametrize("report", REPORTS)
def test_more_rows_are_dealt_out_to_more_tasks(spark, monkeypatch, report):
    laps = spark.range(600).selectExpr(
        "id DIV 20 AS race_id", "id % 2 AS driver_id", "CAST(id % 20 DIV 2 AS INT) AS lap",
        "1 AS position", "CAST(90000 + id % 2 AS INT) AS milliseconds",
    )
    stops = laps.where("lap = 4 - driver_id").selectExpr("race_id", "driver_id", "'1' AS stop", "lap", "20000 AS milliseconds")
    monkeypatch.setattr(timing, "ROWS_PER_TASK", 5)
    result = REPORTS[report](laps, stops)
    assert result.rdd.getNumPartitions() > 10
    assert result.count() > 0
