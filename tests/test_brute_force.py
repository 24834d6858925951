"""Sequential jobs against plain re-implementations of their rules over whole tables."""

from __future__ import annotations

import math
from collections import Counter

import pandas as pd
import pytest

from moodlake.operators.alerts import person_alerts
from moodlake.operators.tracking import track_anchored, track_following
from moodlake.sources.tables import read_table


def _runs(tables: str):
    boxes = pd.read_parquet(f"{tables}/boxes.parquet").drop_duplicates(
        ["run_id", "frame_id", "det_idx"])
    for run_id, run in boxes.groupby("run_id"):
        yield run_id, {fid: f.sort_values("det_idx") for fid, f in run.groupby("frame_id")}


def following_ids(tables: str, max_dist: float = 100.0) -> dict:
    out = {}
    for run_id, frames in _runs(tables):
        prev, prev_fid = [], None
        for fid in sorted(frames):
            tracks = prev if prev_fid == fid - 1 else []
            taken, used, now = set(), set(), []
            for b in frames[fid].itertuples():
                cx, cy = b.box[0] + math.floor(b.box[2] / 2), b.box[1] + math.floor(b.box[3] / 2)
                cands = [(math.hypot(cx - tx, cy - ty), j) for j, (_, tx, ty) in enumerate(tracks)
                         if j not in taken]
                best = min(cands) if cands else None
                if best is not None and best[0] < max_dist:
                    taken.add(best[1])
                    pid = tracks[best[1]][0]
                else:
                    pid = next(i for i in range(1, 10**6)
                               if i not in used and i not in {t[0] for t in tracks})
                used.add(pid)
                now.append((pid, cx, cy))
                out[(run_id, fid, b.det_idx)] = pid
            prev, prev_fid = now, fid
    return out


def anchored_ids(tables: str, max_dist: float = 120.0) -> dict:
    out = {}
    for run_id, frames in _runs(tables):
        tracks, counter = [], 0
        for fid in sorted(frames):
            taken, kept, born = set(), [], []
            for b in frames[fid].itertuples():
                cx, cy = int(b.box[0] + b.box[2] / 2), int(b.box[1] + b.box[3] / 2)
                cands = [(math.hypot(cx - tx, cy - ty), tid) for tid, tx, ty in tracks
                         if tid not in taken]
                best = min(cands) if cands else None
                if best is not None and best[0] < max_dist:
                    taken.add(best[1])
                    kept.append(next(t for t in tracks if t[0] == best[1]))
                    pid = best[1]
                else:
                    counter += 1
                    pid = counter
                    born.append((pid, cx, cy))
                out[(run_id, fid, b.det_idx)] = pid
            tracks = kept + born
    return out


def _as_dict(df) -> dict:
    return {(r.run_id, r.frame_id, r.det_idx): r.person_id for r in df.collect()}


def test_following_tracker_matches_plain_loop(spark, odd):
    assert _as_dict(track_following(read_table(spark, odd, "boxes"))) == following_ids(odd)


def test_anchored_tracker_matches_plain_loop(spark, odd):
    assert _as_dict(track_anchored(read_table(spark, odd, "boxes"))) == anchored_ids(odd)


@pytest.mark.parametrize("chunk", [16, 200])
def test_anchored_ids_do_not_depend_on_how_runs_are_cut(spark, odd, chunk):
    assert _as_dict(track_anchored(read_table(spark, odd, "boxes"), chunk=chunk)) == anchored_ids(odd)


def plain_alerts(tables: str) -> Counter:
    det = pd.read_parquet(f"{tables}/detections.parquet")
    det = det.dropna(subset=["frame_id", "ts_ms", "person_id", "cls_name"])
    det = (det.sort_values(["landed_ts", "ts_ms", "cls_name", "person_id"])
           .drop_duplicates(["run_id", "frame_id", "det_idx"]))
    out = Counter()
    for (run_id, pid), rows in det.groupby(["run_id", "person_id"]):
        rows = rows.sort_values(["ts_ms", "frame_id", "det_idx"])
        recent, stable, last_change, hold, last_still = [], None, None, None, None
        for r in rows.itertuples():
            recent = (recent + [r.cls_name])[-5:]
            if len(recent) < 5:
                continue
            counts = Counter(recent)
            s = min(counts, key=lambda k: (-counts[k], k))
            ts = int(r.ts_ms)
            if s != stable:
                if last_change is None or ts - last_change >= 1000:
                    out[(run_id, pid, r.frame_id, r.det_idx, ts, s, "change")] += 1
                    last_change = ts
                stable, hold, last_still = s, ts, None
            elif ts - hold >= 2000 and (last_still is None or ts - last_still >= 2000):
                last_still = ts
                out[(run_id, pid, r.frame_id, r.det_idx, ts, s, "still")] += 1
    return out


def test_alerts_match_plain_loop(spark, odd):
    got = Counter((r.run_id, r.person_id, r.frame_id, r.det_idx, r.ts_ms, r.label, r.kind)
                  for r in person_alerts(read_table(spark, odd, "detections")).collect())
    assert got == plain_alerts(odd)


def test_smoothing_is_exact_across_small_chunks(spark, odd, monkeypatch):
    """Tiny chunks and rank buckets put chunk and bucket edges everywhere."""
    from moodlake.operators import smoothing
    from moodlake.plans import people
    from oracle import assert_matches

    monkeypatch.setattr(smoothing, "CHUNK_ROWS", 5)
    monkeypatch.setattr(smoothing, "RANK_BUCKET_MS", 700)
    for job, sql in [(people.smooth_labels_full, people.SMOOTH_LABELS_FULL_SQL),
                     (people.smooth_labels_partial, people.SMOOTH_LABELS_PARTIAL_SQL),
                     (people.label_changes, people.LABEL_CHANGES_SQL),
                     (people.label_hold_time, people.LABEL_HOLD_TIME_SQL)]:
        assert_matches(job(spark, odd), sql, odd)


def plain_announcements(tables: str) -> Counter:
    det = pd.read_parquet(f"{tables}/detections.parquet")
    det = det.dropna(subset=["frame_id", "ts_ms", "person_id", "cls_name"])
    det = (det.sort_values(["landed_ts", "ts_ms", "cls_name", "person_id"])
           .drop_duplicates(["run_id", "frame_id", "det_idx"]))
    out = Counter()
    for (run_id, pid), rows in det.groupby(["run_id", "person_id"]):
        recent, stable = [], None
        for r in rows.sort_values(["ts_ms", "frame_id", "det_idx"]).itertuples():
            recent = (recent + [r.cls_name])[-5:]
            counts = Counter(recent)
            s = min(counts, key=lambda k: (-counts[k], k))
            if s != stable:
                stable = s
                out[(run_id, pid, r.frame_id, r.det_idx, int(r.ts_ms), s,
                     f"Person {int(pid)} is {s}")] += 1
    return out


def test_alerts_are_exact_across_small_chunks(spark, odd, monkeypatch):
    """Tiny chunks and rank buckets split every person's votes and stretches over many keys."""
    from moodlake.operators import smoothing
    from moodlake.operators.alerts import announced_changes

    monkeypatch.setattr(smoothing, "CHUNK_ROWS", 5)
    monkeypatch.setattr(smoothing, "RANK_BUCKET_MS", 700)
    det = read_table(spark, odd, "detections")
    got = Counter((r.run_id, r.person_id, r.frame_id, r.det_idx, r.ts_ms, r.label, r.kind)
                  for r in person_alerts(det).collect())
    assert got == plain_alerts(odd)
    said = Counter(tuple(r) for r in announced_changes(det).collect())
    assert said == plain_announcements(odd)
