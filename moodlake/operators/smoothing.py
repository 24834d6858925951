"""Per-person label smoothing as window functions.

A person is ``(run_id, person_id)``: track numbers are local to one producer
run. Observations are ordered by ``(ts_ms, frame_id, det_idx)``. The vote over
the last five observations is Spark's ``mode`` over a five-row frame, which
breaks ties towards the smallest label when deterministic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodlake.operators.prefix import running
from moodlake.schemas import VOTE_FRAMES

PERSON = ["run_id", "person_id"]
ORDER = ["ts_ms", "frame_id", "det_idx"]
OBS_COLUMNS = ["run_id", "person_id", "frame_id", "det_idx", "ts_ms", "cls_name"]


def observations(detections: DataFrame) -> DataFrame:
    """One labelled observation per ``(run_id, frame_id, det_idx)``.

    Rows missing the frame, time, person or label are skipped. Copies of an
    observation (repeated lines, files landed twice) count once; when copies
    disagree, the earliest landed one wins, then the smallest time, label and
    person. The choice is an aggregate, so Spark combines copies on the map
    side before the shuffle.
    """
    rows = detections.filter(
        F.col("frame_id").isNotNull() & F.col("ts_ms").isNotNull()
        & F.col("person_id").isNotNull() & F.col("cls_name").isNotNull())
    pick = F.min(F.struct(
        F.col("landed_ts") if "landed_ts" in detections.columns else F.lit(None).cast("timestamp"),
        "ts_ms", "cls_name", "person_id")).alias("o")
    return (rows.groupBy("run_id", "frame_id", "det_idx").agg(pick)
            .select("run_id", F.col("o.person_id").alias("person_id"), "frame_id", "det_idx",
                    F.col("o.ts_ms").alias("ts_ms"), F.col("o.cls_name").alias("cls_name")))


# Observations per chunk when a person's rows are split for windows, and the
# time bucket (ms) used to number them. Each chunk also receives the last
# rows of the chunk before it, enough for the window to look back, so a
# person with a very long history is voted on by many tasks.
CHUNK_ROWS = 4096
RANK_BUCKET_MS = 60_000


def with_rank(obs: DataFrame) -> DataFrame:
    """Add ``k``, the 1-based position of each observation in its person's order."""
    bucket = F.floor(F.col("ts_ms") / F.lit(RANK_BUCKET_MS))
    return running(obs, PERSON, bucket, False, [F.col(c) for c in ORDER], {"k": F.lit(1)})


def chunked(ranked: DataFrame, lookback: int, chunk: int | None = None) -> DataFrame:
    """Tag rows with their chunk of positions and copy each chunk's last rows into the next.

    Copies carry ``halo = true`` and only serve as look-back context.
    """
    chunk = max(chunk or CHUNK_ROWS, lookback)
    c = F.floor((F.col("k") - 1) / F.lit(chunk))
    own = ranked.withColumns({"chunk": c, "halo": F.lit(False)})
    if lookback <= 0:
        return own
    tail = (ranked.filter(F.pmod(F.col("k") - 1, F.lit(chunk)) >= F.lit(chunk - lookback))
            .withColumns({"chunk": c + 1, "halo": F.lit(True)}))
    return own.unionByName(tail)


def chunk_window() -> Window:
    return Window.partitionBy(*PERSON, "chunk").orderBy(*ORDER)


def voted_chunks(obs: DataFrame, frames: int = VOTE_FRAMES, full: bool = True,
                 out: str = "smoothed", extra: int = 0) -> DataFrame:
    """Chunked rows, look-back copies included, with the vote in ``out``.

    With ``extra`` more look-back rows, the last ``extra`` copies before a
    chunk also carry a correct vote, so a ``lag`` of the vote over
    ``chunk_window()`` is right for every row of the chunk itself.
    """
    rows = chunked(with_rank(obs), frames - 1 + extra)
    vote = F.mode("cls_name", True).over(chunk_window().rowsBetween(-(frames - 1), 0))
    if full:
        vote = F.when(F.col("k") >= frames, vote)
    return rows.withColumn(out, vote)


def with_vote(obs: DataFrame, frames: int = VOTE_FRAMES, full: bool = True,
              out: str = "smoothed") -> DataFrame:
    """Add the majority label over this and up to ``frames - 1`` earlier observations.

    ``full`` leaves the first ``frames - 1`` observations of a person null.
    The result keeps ``k``, the observation's position.
    """
    return voted_chunks(obs, frames, full, out).filter(~F.col("halo")).drop("chunk", "halo")


def voted_with_previous(obs: DataFrame, frames: int, full: bool, out: str,
                        prev: str) -> DataFrame:
    """The vote and the previous observation's vote, from one chunked window pass."""
    rows = voted_chunks(obs, frames, full, out, extra=1)
    return (rows.withColumn(prev, F.lag(out).over(chunk_window()))
            .filter(~F.col("halo")).drop("chunk", "halo"))


def smooth_labels(detections: DataFrame, full: bool = True, frames: int = VOTE_FRAMES) -> DataFrame:
    """Smoothed label for every observation of every person."""
    return with_vote(observations(detections), frames, full).select(*OBS_COLUMNS, "smoothed")


def label_changes(detections: DataFrame, frames: int = VOTE_FRAMES) -> DataFrame:
    """Each person's first smoothed label and every change of it, with no cooldown.

    Uses the partial vote, which exists from the first observation.
    """
    voted = voted_with_previous(observations(detections), frames, False, "label", "prev_label")
    return (voted
            .filter(F.col("prev_label").isNull() | (F.col("prev_label") != F.col("label")))
            .select("run_id", "person_id", "frame_id", "det_idx", "ts_ms", "prev_label", "label"))


def held_votes(obs: DataFrame, frames: int = VOTE_FRAMES) -> DataFrame:
    """Full votes from the fifth observation on, with the stretch each belongs to.

    A row is ``changed`` when its vote differs from the previous row's (the
    fifth row always is). ``hold_start_ms`` and ``stretch`` are the time and
    position of the last changed row up to this one. Times and positions only
    grow along a person's order, so both are running maxima, taken in two
    levels like the positions.
    """
    flagged = (voted_with_previous(obs, frames, True, "smoothed", "prev")
               .filter(F.col("smoothed").isNotNull()))
    changed = F.col("prev").isNull() | (F.col("prev") != F.col("smoothed"))
    bucket = F.floor(F.col("ts_ms") / F.lit(RANK_BUCKET_MS))
    return running(flagged.withColumn("changed", changed), PERSON, bucket, False,
                   [F.col(c) for c in ORDER],
                   {"hold_start_ms": F.when(F.col("changed"), F.col("ts_ms")),
                    "stretch": F.when(F.col("changed"), F.col("k"))}, fn="max")


def label_hold_time(detections: DataFrame, frames: int = VOTE_FRAMES) -> DataFrame:
    """How long the full-vote label has held at each observation from the fifth on.

    ``hold_start_ms`` is the time of the first observation of the current
    unbroken run of equal smoothed labels.
    """
    held = held_votes(observations(detections), frames)
    return held.select("run_id", "person_id", "frame_id", "det_idx", "ts_ms", "smoothed",
                       "hold_start_ms",
                       (F.col("ts_ms") - F.col("hold_start_ms")).alias("held_ms"))
