"""Person tracking over raw detector boxes, and what the trackers see.

Centres are computed as column expressions; only the greedy assignment, which
depends on earlier assignments, runs in the ordered scan, one run at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from moodlake.functions.boxes import anchor_centre, box_centre_floor
from moodlake.operators.machines import AnchoredPiece, FollowingTracker
from moodlake.operators.prefix import materialize, running
from moodlake.operators.scan import sorted_scan
from moodlake.schemas import ANCHOR_MAX_DIST, FOLLOW_MAX_DIST

TRACK_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("frame_id", T.LongType()),
    T.StructField("det_idx", T.IntegerType()),
    T.StructField("person_id", T.IntegerType()),
])


def following_centres(boxes: DataFrame) -> DataFrame:
    cx, cy = box_centre_floor("box")
    return boxes.select("run_id", "frame_id", "det_idx", cx.alias("cx"), cy.alias("cy"))


def anchored_centres(boxes: DataFrame) -> DataFrame:
    cx, cy = anchor_centre("box")
    return boxes.select("run_id", "frame_id", "det_idx",
                        cx.cast("double").alias("cx"), cy.cast("double").alias("cy"))


# Frame numbers per chunk when numbering a run's segments; each chunk is one
# window partition, so a long run is numbered by many tasks.
SEGMENT_CHUNK = 4096


def gap_segments(frames: DataFrame, chunk: int = SEGMENT_CHUNK) -> DataFrame:
    """Number the stretches of consecutive frame numbers within each run.

    ``frames`` holds ``(run_id, frame_id)``. A frame starts a segment when
    the frame number before it is absent. The segment number is the count of
    starts up to the frame, taken in two levels: per chunk of ``chunk`` frame
    numbers, then within the chunk, so no task holds a whole run.
    """
    f = frames.select("run_id", "frame_id").distinct()
    prev = f.select("run_id", (F.col("frame_id") + 1).alias("frame_id"), F.lit(1).alias("p"))
    flagged = (f.join(prev, ["run_id", "frame_id"], "left")
               .withColumn("start", F.col("p").isNull().cast("int"))
               .withColumn("chunk", F.floor(F.col("frame_id") / F.lit(chunk))))
    per_chunk = flagged.groupBy("run_id", "chunk").agg(F.sum("start").alias("n"))
    before = Window.partitionBy("run_id").orderBy("chunk").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = per_chunk.select("run_id", "chunk",
                               F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    within = Window.partitionBy("run_id", "chunk").orderBy("frame_id").rowsBetween(
        Window.unboundedPreceding, 0)
    return (flagged.join(offsets, ["run_id", "chunk"])
            .select("run_id", "frame_id",
                    (F.col("offset") + F.sum("start").over(within)).alias("segment")))


def track_following(boxes: DataFrame, max_dist: float = FOLLOW_MAX_DIST) -> DataFrame:
    """Person IDs by greedy matching to the previous frame; freed IDs are reused.

    A missing frame number clears every track and frees every ID, so the
    stretches between gaps are independent: each is scanned as its own key,
    which spreads a long run over many tasks.
    """
    centres = following_centres(boxes)
    keyed = centres.join(gap_segments(centres), ["run_id", "frame_id"])
    return sorted_scan(keyed, ["run_id", "segment"], ["frame_id", "det_idx"],
                       lambda key: FollowingTracker(key, max_dist), TRACK_SCHEMA)


PIECE_SCHEMA = T.StructType([
    T.StructField("part", T.StringType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("piece", T.LongType()),
    T.StructField("frame_id", T.LongType()),
    T.StructField("det_idx", T.IntegerType()),
    T.StructField("place", T.IntegerType()),
    T.StructField("first_frame", T.LongType()),
    T.StructField("first_place", T.IntegerType()),
])


def _with_lead_in(pieces: DataFrame) -> DataFrame:
    """The chunks that each piece reads: its own, and the one before them."""
    following = F.lead("piece").over(Window.partitionBy("run_id").orderBy("chunk"))
    lead_in = pieces.withColumn("next", following).where("next <> piece")
    return pieces.unionByName(lead_in.select("run_id", "chunk", F.col("next").alias("piece")))


def _false_starts(scanned: DataFrame) -> DataFrame:
    """Pieces that began with other tracks than the piece before them ended with."""
    frame = ["run_id", "frame_id", "place"]
    ends = scanned.where("part = 'end'").select(
        *frame, F.col("first_frame").alias("true_frame"), F.col("first_place").alias("true_place"))
    return (scanned.where("part = 'lead'").join(ends, frame)
            .where("first_frame <> true_frame or first_place <> true_place")
            .select("run_id", "piece").distinct())


def anchored_pieces(centres: DataFrame, max_dist: float, chunk: int) -> DataFrame:
    """Every box with the first box of its track, from pieces of runs scanned side by side.

    A piece is a chunk of ``chunk`` frame numbers. Its scan starts one chunk early,
    without tracks; by its first own frame it usually follows the tracks that a scan of
    the whole run would. Where it does not, because somebody stood still for all of the
    lead-in, the piece is joined to the one before it and the two are scanned again as
    one. Each time this happens, twice as many of the chunks that follow are joined too,
    so the scans stay few; at worst a run ends up as a single piece, scanned in one task.
    """
    centres = centres.withColumn("chunk", F.floor(F.col("frame_id") / F.lit(chunk)))

    def scan(reads: DataFrame) -> DataFrame:
        return materialize(sorted_scan(
            centres.join(reads, ["run_id", "chunk"]), ["run_id", "piece"], ["frame_id", "det_idx", "cx", "cy"],
            lambda key: AnchoredPiece(key, int(key[1]) * chunk, max_dist), PIECE_SCHEMA), "pieces")

    pieces = materialize(centres.select("run_id", "chunk", F.col("chunk").alias("piece")).distinct(), "chunks")
    scanned = scan(_with_lead_in(pieces))
    along, reach = Window.partitionBy("run_id").orderBy("chunk"), 1
    while not (wrong := materialize(_false_starts(scanned), "false_starts")).isEmpty():
        near = F.max("wrong").over(along.rowsBetween(1 - reach, 0))
        marked = (pieces.join(wrong.withColumn("wrong", F.lit(True)), ["run_id", "piece"], "left")
                  .withColumn("stands", F.when(near.isNull() & (F.col("chunk") == F.col("piece")), F.col("piece"))))
        regrouped = materialize(marked.select(
            "run_id", "chunk", "piece", F.last("stands", ignorenulls=True).over(along).alias("joined")), "regrouped")
        reach *= 2
        grown = regrouped.where("joined <> piece").select("run_id", F.col("joined").alias("piece")).distinct()
        stale = regrouped.join(grown.withColumnRenamed("piece", "joined"), ["run_id", "joined"])
        pieces = regrouped.select("run_id", "chunk", F.col("joined").alias("piece"))
        again = scan(_with_lead_in(pieces).join(grown, ["run_id", "piece"]))
        scanned = scanned.join(stale, ["run_id", "piece"], "left_anti").unionByName(again)
    return scanned.where("part = 'own'")


def track_anchored(boxes: DataFrame, max_dist: float = ANCHOR_MAX_DIST, chunk: int = SEGMENT_CHUNK) -> DataFrame:
    """Person IDs by greedy matching to each track's first centre; IDs only grow.

    A person's ID is the number of tracks that began in the run up to theirs, which
    is counted once the tracks are known, so long runs are tracked by many tasks.
    """
    tracked = anchored_pieces(anchored_centres(boxes), max_dist, chunk)
    firsts = tracked.where("frame_id = first_frame and place = first_place").select(
        "run_id", "first_frame", "first_place")
    people = running(firsts, ["run_id"], F.floor(F.col("first_frame") / F.lit(chunk)), False,
                     [F.col("first_frame"), F.col("first_place")], {"person_id": F.lit(1)})
    return tracked.join(people, ["run_id", "first_frame", "first_place"]).select(
        "run_id", "frame_id", "det_idx", F.col("person_id").cast("int").alias("person_id"))


def track_candidates(boxes: DataFrame, max_dist: float = FOLLOW_MAX_DIST) -> DataFrame:
    """Pairs of a box and a previous-frame box of the same run closer than ``max_dist``.

    An equi-join on ``(run_id, frame_id - 1)``, so each frame meets only its
    predecessor; the distance is a post-join predicate.
    """
    cur = following_centres(boxes)
    prev = cur.select("run_id", (F.col("frame_id") + 1).alias("frame_id"),
                      F.col("det_idx").alias("prev_det_idx"),
                      F.col("cx").alias("pcx"), F.col("cy").alias("pcy"))
    dist = F.sqrt((F.col("cx") - F.col("pcx")) ** 2 + (F.col("cy") - F.col("pcy")) ** 2)
    return (cur.join(prev, ["run_id", "frame_id"])
            .withColumn("dist", dist)
            .filter(F.col("dist") < F.lit(max_dist))
            .select("run_id", "frame_id", "det_idx", "prev_det_idx", "dist"))
