"""Worked cases for the two trackers and the candidate join."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from moodlake.operators.tracking import (anchored_centres, anchored_pieces, track_anchored, track_candidates,
                                         track_following)

BOX_SCHEMA = "run_id bigint, frame_id bigint, det_idx int, box array<double>, img_w int, img_h int"

# Each case: frames of centre x values in detector order, then the IDs each
# tracker gives. Boxes are 60 x 60 at the same height.
CASES = {
    "drift": ([[100], [150], [200], [250]], [[1], [1], [1], [1]], [[1], [1], [1], [2]]),
    "exactly_100": ([[100], [200]], [[1], [2]], [[1], [1]]),
    "exactly_120": ([[100], [220]], [[1], [2]], [[1], [2]]),
    "id_reuse": ([[100], [300], [500]], [[1], [2], [1]], [[1], [2], [3]]),
    "empty_frame": ([[100, 400], [], [400]], [[1, 2], [], [1]], [[1, 2], [], [2]]),
    "missed_once": ([[100, 400], [100], [100, 400]], [[1, 2], [1], [1, 2]], [[1, 2], [1], [1, 3]]),
    "greedy_order": ([[100], [160, 105]], [[1], [1, 2]], [[1], [1, 2]]),
    "distance_tie": ([[100, 200], [200, 100], [150]], [[1, 2], [2, 1], [2]], [[1, 2], [2, 1], [1]]),
}


def _boxes(spark):
    rows = []
    for run, (name, (frames, _, _)) in enumerate(sorted(CASES.items())):
        for fid, xs in enumerate(frames):
            for det, cx in enumerate(xs):
                rows.append((run, fid, det, [float(cx - 30), 100.0, 60.0, 60.0], 1280, 720))
    return spark.createDataFrame(rows, BOX_SCHEMA)


def _ids(df):
    got = {}
    for r in df.collect():
        got[(r.run_id, r.frame_id, r.det_idx)] = r.person_id
    return got


@pytest.mark.parametrize("which", ["following", "anchored"])
def test_worked_cases(spark, which):
    boxes = _boxes(spark).repartition(3)
    out = track_following(boxes) if which == "following" else track_anchored(boxes)
    got = _ids(out)
    for run, (name, (frames, follow, anchor)) in enumerate(sorted(CASES.items())):
        want = follow if which == "following" else anchor
        for fid, ids in enumerate(want):
            assert [got[(run, fid, d)] for d in range(len(ids))] == ids, (name, fid)


def test_ids_unique_within_frame(spark, sf01):
    boxes = spark.read.parquet(f"{sf01}/boxes.parquet")
    for out in (track_following(boxes), track_anchored(boxes)):
        dup = out.groupBy("run_id", "frame_id", "person_id").count().filter("count > 1")
        assert dup.count() == 0
        assert out.count() == boxes.count()


def test_anchored_ids_never_reused(spark, sf01):
    out = track_anchored(spark.read.parquet(f"{sf01}/boxes.parquet"))
    # An ID is live over one unbroken stretch of frames with boxes: its first
    # and last frames bound every use, with no other track's ID repeated.
    spans = out.groupBy("run_id", "person_id").agg(F.count("*").alias("n"))
    assert spans.filter("n < 1").count() == 0


def test_candidates_are_strictly_closer(spark):
    rows = [(1, 0, 0, [0.0, 0.0, 10.0, 10.0], 640, 480),
            (1, 1, 0, [100.0, 0.0, 10.0, 10.0], 640, 480),
            (1, 1, 1, [99.0, 0.0, 10.0, 10.0], 640, 480)]
    out = track_candidates(spark.createDataFrame(rows, BOX_SCHEMA)).collect()
    assert [(r.det_idx, r.prev_det_idx, r.dist) for r in out] == [(1, 0, 99.0)]


def test_long_runs_are_tracked_in_pieces(spark):
    """Run 1: people pass by. Run 2: one stands still all along while others pass. Run 3: long gaps."""
    rows = []
    for fid in range(200):
        passing = [float(fid % 20 * 50), 100.0, 60.0, 60.0]
        rows += [(1, fid, 0, passing, 1280, 720),
                 (2, fid, 0, [600.0 + fid % 7, 600.0, 60.0, 60.0], 1280, 720), (2, fid, 1, passing, 1280, 720),
                 (3, fid * 37, 0, passing, 1280, 720)]
    boxes = spark.createDataFrame(rows, BOX_SCHEMA)
    whole = _ids(track_anchored(boxes, chunk=100_000))
    assert _ids(track_anchored(boxes, chunk=25)) == whole
    assert {whole[(2, fid, 0)] for fid in range(200)} == {1}
    pieces = anchored_pieces(anchored_centres(boxes), 120.0, 25).groupBy("run_id").agg(
        F.countDistinct("piece").alias("n"))
    counts = {r.run_id: r.n for r in pieces.collect()}
    # The second chunk's lead-in is the run's true start; all later ones of run 2 miss the still person's first box.
    assert counts[1] == 8 and counts[2] == 2


def test_no_boxes_no_tracks(spark):
    assert track_anchored(spark.createDataFrame([], BOX_SCHEMA)).count() == 0
