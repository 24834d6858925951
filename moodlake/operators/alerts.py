"""Per-person alerts: smoothed label changes with a cooldown, and "still" reminders.

The vote, the change flags and the stretches of one held label are window
functions over position chunks, so a person with a long history is spread
over many tasks. What stays sequential is the cooldown: a row is kept when it
lies at least a gap after the last kept row, which depends on the earlier
choices. That chain runs as an ordered scan over the changed rows of a person
(change alerts) and over the rows of one stretch (still reminders), never over
all of a person's rows in one task.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from moodlake.operators.prefix import materialize
from moodlake.operators.scan import Machine, sorted_scan
from moodlake.operators.smoothing import ORDER, PERSON, held_votes, label_changes, observations
from moodlake.schemas import CHANGE_COOLDOWN_MS, PERSIST_MS, VOTE_FRAMES

CHANGE_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("person_id", T.IntegerType()),
    T.StructField("frame_id", T.LongType()),
    T.StructField("det_idx", T.IntegerType()),
    T.StructField("ts_ms", T.LongType()),
    T.StructField("label", T.StringType()),
    T.StructField("message", T.StringType()),
])

ALERT_SCHEMA = T.StructType(CHANGE_SCHEMA.fields + [T.StructField("kind", T.StringType())])

CHAIN_COLUMNS = ["frame_id", "det_idx", "ts_ms", "label"]


class GapChain(Machine):
    """Keeps the first row of a key, then each row at least ``gap_ms`` after the last kept one.

    Rows arrive in time order with ``frame_id, det_idx, ts_ms, label``; the
    key starts with ``(run_id, person_id)``. Kept rows become alerts of
    ``kind`` with the message "Person <id> <verb> <label>".
    """

    def __init__(self, key: tuple, gap_ms: int, verb: str, kind: str):
        self.run_id, self.person_id = key[0], key[1]
        self.gap_ms = gap_ms
        self.verb = verb
        self.kind = kind
        self.last: int | None = None

    def feed(self, rows: pd.DataFrame) -> list[tuple]:
        out: list[tuple] = []
        for fid, det, ts, label in zip(rows["frame_id"].to_numpy(), rows["det_idx"].to_numpy(),
                                       rows["ts_ms"].to_numpy(), rows["label"].to_numpy()):
            ts = int(ts)
            if self.last is None or ts - self.last >= self.gap_ms:
                self.last = ts
                out.append((self.run_id, self.person_id, int(fid), int(det), ts, label,
                            f"Person {self.person_id} {self.verb} {label}", self.kind))
        return out


def alert_votes(detections: DataFrame, frames: int = VOTE_FRAMES) -> DataFrame:
    """Each observation's full vote as ``label``, its change flag and its stretch."""
    return held_votes(observations(detections), frames).select(
        *PERSON, "frame_id", "det_idx", "ts_ms", F.col("smoothed").alias("label"), "changed",
        "stretch", "hold_start_ms")


def change_chain(votes: DataFrame, cooldown_ms: int = CHANGE_COOLDOWN_MS) -> DataFrame:
    """Change alerts: changed rows at least ``cooldown_ms`` after the last change alert."""
    return sorted_scan(
        votes.filter(F.col("changed")).select(*PERSON, *CHAIN_COLUMNS), PERSON, ORDER,
        lambda key: GapChain(key, cooldown_ms, "is", "change"), ALERT_SCHEMA)


def still_chain(votes: DataFrame, persist_ms: int = PERSIST_MS) -> DataFrame:
    """Still alerts: per stretch, rows ``persist_ms`` into it and ``persist_ms`` apart."""
    return sorted_scan(
        votes.filter(F.col("ts_ms") - F.col("hold_start_ms") >= F.lit(persist_ms))
        .select(*PERSON, "stretch", *CHAIN_COLUMNS), [*PERSON, "stretch"], ORDER,
        lambda key: GapChain(key, persist_ms, "still", "still"), ALERT_SCHEMA)


def person_alerts(detections: DataFrame, frames: int = VOTE_FRAMES,
                  cooldown_ms: int = CHANGE_COOLDOWN_MS, persist_ms: int = PERSIST_MS) -> DataFrame:
    """Change and still alerts for every person, with ``kind`` telling them apart.

    From the fifth observation a person has a full vote. A change of it gives
    a change alert unless the last change alert was under ``cooldown_ms``
    earlier; the stretch it starts gives a still alert once the label has
    held ``persist_ms``, then again at gaps of at least ``persist_ms``. The
    votes feed both chains, so they are staged once.
    """
    votes = materialize(alert_votes(detections, frames), "alert_votes")
    return change_chain(votes, cooldown_ms).unionByName(still_chain(votes, persist_ms))


def change_alerts(detections: DataFrame, frames: int = VOTE_FRAMES,
                  cooldown_ms: int = CHANGE_COOLDOWN_MS) -> DataFrame:
    """Alerts on a smoothed-label change unless the last change alert was under 1 s ago."""
    return change_chain(alert_votes(detections, frames), cooldown_ms).drop("kind")


def persistence_alerts(detections: DataFrame, frames: int = VOTE_FRAMES,
                       persist_ms: int = PERSIST_MS) -> DataFrame:
    """Alerts when a smoothed label has held 2 s, then at gaps of at least 2 s."""
    return still_chain(alert_votes(detections, frames), persist_ms).drop("kind")


def announced_changes(detections: DataFrame, frames: int = VOTE_FRAMES) -> DataFrame:
    """The first smoothed label and each change, as messages, with no cooldown.

    With no cooldown nothing depends on earlier output, so this is the
    partial-vote change list of ``label_changes`` with a message added.
    """
    msg = F.concat(F.lit("Person "), F.col("person_id").cast("string"), F.lit(" is "),
                   F.col("label"))
    return label_changes(detections, frames).select(
        *[F.col(f.name).cast(f.dataType) for f in CHANGE_SCHEMA.fields if f.name != "message"],
        msg.alias("message"))
