"""Streams give the batch result, survive restarts and keep their file layouts."""

from __future__ import annotations

import glob
import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from moodlake.operators import alerts, tracking
from moodlake.operators.prefix import materialize
from moodlake.plans import people, streams
from moodlake.sources.tables import read_table
from moodlake.streaming.batches import read_batches, write_batch
from moodlake.streaming.stateful import END_OF_RUN, MARK_SCHEMA, SHARES, SLOTS, _with_marks, unpack
from oracle import rows_of


def same_rows(a, b):
    ga, _ = rows_of(a.columns, [tuple(r) for r in a.collect()], 6)
    gb, _ = rows_of(b.columns, [tuple(r) for r in b.collect()], 6)
    assert ga == gb, (sum(ga.values()), sum(gb.values()))


@pytest.mark.parametrize("anchored", [False, True])
def test_tracker_stream_equals_batch(spark, odd, anchored):
    job = streams.track_anchored_stream if anchored else streams.track_following_stream
    batch = tracking.track_anchored if anchored else tracking.track_following
    same_rows(job(spark, odd), batch(read_table(spark, odd, "boxes")))


def test_alert_streams_equal_batch(spark, odd):
    det = read_table(spark, odd, "detections")
    same_rows(streams.change_alerts_stream(spark, odd), alerts.person_alerts(det))
    same_rows(streams.stream_label_changes(spark, odd), alerts.announced_changes(det))


def test_group_mood_stream_equals_batch(spark, odd):
    same_rows(streams.group_mood_stream(spark, odd),
              people.group_mood(spark, odd).select("run_id", "frame_id", "group_mood"))


def parts_by(df, column, n, folder):
    """Write ``df`` as ``n`` files to be streamed one per micro-batch, dealt by ``column``."""
    for i in range(n):
        df.filter(F.pmod(F.xxhash64(column), F.lit(n)) == i).coalesce(1).write.mode("append").parquet(folder)


def say(spark, base, marks):
    """Append progress marks: pairs of a run and the frame up to which it has arrived."""
    spark.createDataFrame(marks, MARK_SCHEMA).coalesce(1).write.mode("append").parquet(f"{base}/marks")


@pytest.mark.parametrize("slots", [1, SLOTS])
def test_many_runs_wait_in_few_keys(spark, slots):
    """Made-up runs of one row each: the keys of the state, which take the time, do not grow with them."""
    n = 20_000
    rows = spark.range(n, numPartitions=1).selectExpr("id AS run_id", "0L AS frame_id")
    marks = spark.range(n, numPartitions=1).selectExpr("id AS run_id", f"{END_OF_RUN} AS upto")
    keyed = _with_marks(rows, marks, slots)
    assert keyed.count() <= 2 * SHARES
    waiting = [unpack(data) for data, in keyed.where("rows is not null").select("rows").collect()]
    assert sorted(run for table in waiting for run in table["run_id"].to_pylist()) == list(range(n))


def test_a_repeated_batch_is_written_once(spark):
    """A batch tried again after it was written adds nothing; one that was cut off leaves nothing."""
    base = tempfile.mkdtemp(prefix="batches-")
    rows = spark.range(5)
    write_batch(rows, f"{base}/out", 7)
    write_batch(rows, f"{base}/out", 7)
    write_batch(rows, f"{base}/out", 8)
    os.remove(glob.glob(f"{base}/out/batch=8/*/_SUCCESS")[0])
    assert read_batches(spark, f"{base}/out", rows.schema).count() == 5
    write_batch(rows, f"{base}/out", 8)
    assert read_batches(spark, f"{base}/out", rows.schema).count() == 10


def test_restating_gold_twice_changes_nothing(spark, odd):
    from moodlake.operators import medallion

    base = tempfile.mkdtemp(prefix="restated-")
    changed = streams.gold_restatement(spark, odd, out_dir=base).count()
    gold = spark.read.parquet(f"{base}/gold")
    again = medallion.restate_gold(gold, gold.drop("processed_ts").withColumn("processed_ts", F.current_timestamp()))
    assert changed > 0
    assert again.filter("streamed_detections <> detections").count() == 0
    assert again.drop("streamed_detections").exceptAll(gold).count() == 0


def test_live_layers_hold_what_landed(spark, odd):
    """Started on nothing, stopped midway and resumed. Cameras with no name and an empty one stay apart."""
    tables = tempfile.mkdtemp(prefix="cameras-")
    det = read_table(spark, odd, "detections").withColumn("source_id", F.expr(
        "CASE det_idx WHEN 0 THEN '' WHEN 1 THEN '007' WHEN 2 THEN '7' ELSE source_id END"))
    det.write.parquet(f"{tables}/detections.parquet")
    got = streams.medallion_live(spark, tables, triggers=["1 second"] * 3)
    names = ["model", "source_id"]
    want = det.groupBy(*names).agg(
        F.count("*").alias("landed_rows"), F.count("*").alias("bronze_rows"),
        F.count_if((F.col("conf") >= 0.35) & F.col("cls_name").isNotNull()).alias("silver_rows"))
    got = materialize(got)
    same_rows(got.drop("gold_detections"), want)
    assert got.filter("gold_detections > 3 * silver_rows").isEmpty()
    assert got.agg(F.sum("gold_detections")).first()[0] > 0


def test_a_history_lands_in_few_files(spark, sf001):
    """Landing a whole table makes a file per task and model, not one per 100 rows."""
    base = tempfile.mkdtemp(prefix="history-")
    tables = tempfile.mkdtemp(prefix="tables-")
    det = read_table(spark, sf001, "detections")
    det.union(det).union(det).union(det).write.parquet(f"{tables}/detections.parquet")
    assert streams.bronze_landing(spark, tables, out_dir=base).count() == 4 * det.count()
    files = glob.glob(f"{base}/landing/model=*/*.json")
    assert any(sum(1 for _ in open(f, encoding="utf-8")) > 100 for f in files)
