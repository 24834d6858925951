"""Worked cases for smoothing and alerts."""

from __future__ import annotations

from moodlake.operators.alerts import announced_changes, person_alerts
from moodlake.operators.smoothing import label_hold_time, smooth_labels

DET_SCHEMA = ("run_id bigint, person_id int, frame_id bigint, det_idx int, ts_ms bigint, "
              "cls_name string, landed_ts timestamp")
T0 = 1_772_400_000_000


def _one_person(spark, labels, step_ms=250):
    rows = [(7, 1, i, 0, T0 + i * step_ms, lab, None) for i, lab in enumerate(labels)]
    return spark.createDataFrame(rows, DET_SCHEMA)


def test_alert_sequence(spark):
    det = _one_person(spark, ["happy"] * 15 + ["sad"] * 3 + ["angry"] * 12)
    alerts = sorted((r.ts_ms - T0, r.kind, r.label, r.message)
                    for r in person_alerts(det).collect())
    assert alerts == [
        (1000, "change", "happy", "Person 1 is happy"),
        (3000, "still", "happy", "Person 1 still happy"),
        (4250, "change", "sad", "Person 1 is sad"),
        (7000, "still", "angry", "Person 1 still angry"),
    ]


def test_announced_changes(spark):
    det = _one_person(spark, ["happy"] * 15 + ["sad"] * 3 + ["angry"] * 12)
    got = sorted((r.ts_ms - T0, r.label) for r in announced_changes(det).collect())
    assert got == [(0, "happy"), (4250, "sad"), (5000, "angry")]


def test_vote_tie_goes_to_first_label(spark):
    det = _one_person(spark, ["sad", "sad", "happy", "happy", "fear"])
    got = {r.frame_id: r.smoothed for r in smooth_labels(det, full=True).collect()}
    assert got == {0: None, 1: None, 2: None, 3: None, 4: "happy"}


def test_hold_time_restarts_on_change(spark):
    det = _one_person(spark, ["a"] * 6 + ["b"] * 4, step_ms=100)
    got = {r.frame_id: (r.smoothed, r.held_ms) for r in label_hold_time(det).collect()}
    assert got[4] == ("a", 0)
    assert got[7] == ("a", 300)
    assert got[8] == ("b", 0)
    assert got[9] == ("b", 100)
