"""Invariants: window counts, partitioning independence, split counts, label parsing."""

from __future__ import annotations

import os
import tempfile
from moodlake.operators.tracking import track_following
from moodlake.plans import people
from moodlake.sources.tables import read_table


def test_results_do_not_depend_on_shuffle_partitions(spark, odd):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("3", "17"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            ids = sorted(tuple(r) for r in track_following(read_table(spark, odd, "boxes")).collect())
            alerts = sorted(tuple(r) for r in people.change_alerts(spark, odd).collect())
            results.append((ids, alerts))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]
