"""Answers about each run as soon as it is complete, while other runs still arrive.

Trackers, votes and group moods need the rows of a run in order, and no fixed delay is
safe: runs land hours late, frames after their detections. So a producer, or whoever
watches its files, states the progress of a run: a mark (run_id, upto) says that all
frames up to ``upto`` have arrived, and ``END_OF_RUN`` that the whole run has. Rows wait in
keyed state until a mark covers them. A stopped stream resumes from its checkpoint with
nothing lost or repeated.

Spark hands rows to keyed state one by one, which takes far longer than what is done with
them. So tasks first pack their rows, many to a binary value in Arrow's format, and rows
wait and leave the state packed as well.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from moodlake.operators.machines import FrameMachine
from moodlake.operators.prefix import materialize
from moodlake.streaming.batches import write_batch

MARK_SCHEMA = T.StructType([T.StructField("run_id", T.LongType()), T.StructField("upto", T.LongType())])
END_OF_RUN = (1 << 63) - 1

# Frames of a run that wait together, and keys that a long run's stretches of frames are spread over.
FRAMES = 4096
SLOTS = 16
# Keys that the waiting rows of all runs share.
SHARES = 256
# Rows that a task packs at once.
PACK_ROWS = 1 << 19


def pack(rows: pa.Table) -> bytes:
    out = pa.BufferOutputStream()
    with pa.ipc.new_stream(out, rows.schema) as stream:
        stream.write_table(rows)
    return out.getvalue().to_pybytes()


def unpack(data: bytes) -> pa.Table:
    return pa.ipc.open_stream(data).read_all()


def packed(rows: DataFrame, name: str) -> DataFrame:
    """Columns share and ``name``: the rows of a task whose run and slot belong to a share, many at a time."""
    def together(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(held)
        shares = table["share"].to_numpy()
        order = np.argsort(shares, kind="stable")
        ranked, shares = table.drop_columns(["share", "slot"]).take(order).combine_chunks(), shares[order]
        first = np.flatnonzero(np.r_[True, shares[1:] != shares[:-1]])
        parts = [pack(ranked.slice(i, j - i)) for i, j in zip(first, [*first[1:], len(order)])]
        return pa.RecordBatch.from_pydict({"share": shares[first], name: pa.array(parts, pa.binary())})

    def all_of_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += batch.num_rows
            if size >= PACK_ROWS:
                yield together(held)
                held, size = [], 0
        if size:
            yield together(held)

    return rows.withColumn("share", F.pmod(F.xxhash64("run_id", "slot"), F.lit(SHARES))).mapInArrow(
        all_of_task, f"share bigint, {name} binary")


def covered_upto(runs: np.ndarray, marks: pa.Table) -> np.ndarray:
    """The last frame that the marks, one per run in ascending order, cover in each of these runs; -1 without one."""
    if not len(marks):
        return np.full(len(runs), -1)
    known, upto = marks["run_id"].to_numpy(), marks["upto"].to_numpy()
    at = np.minimum(np.searchsorted(known, runs), len(known) - 1)
    return np.where(known[at] == runs, upto[at], -1)


def latest_marks(marks: Sequence[pa.Table]) -> pa.Table:
    return pa.concat_tables(marks).group_by("run_id").aggregate([("upto", "max")]).rename_columns(
        ["run_id", "upto"]).sort_by("run_id")


NO_MARKS = pa.table({"run_id": pa.array([], pa.int64()), "upto": pa.array([], pa.int64())})


class WaitingRows(StatefulProcessor):
    """Holds packed rows by stretches of frames and hands them on once a mark covers them.

    Rows that arrive after a mark has covered their frame are left out, because
    what they belong to has been answered.
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.waiting = handle.getMapState("waiting", "stretch bigint, piece bigint", "rows binary")
        self.told = handle.getValueState("told", "marks binary, pieces bigint")

    def handleInputRows(self, key: tuple, rows: Iterator[pd.DataFrame], timerValues: object) -> Iterator[pd.DataFrame]:
        known = self.told.get() if self.told.exists() else None
        marks, self.pieces = (unpack(known[0]), known[1]) if known else (NO_MARKS, 0)
        fresh, more = [], []
        for batch in rows:
            more += [unpack(data) for data in batch["marks"].dropna()]
            fresh += [unpack(data) for data in batch["rows"].dropna()]
            if sum(map(len, fresh)) >= PACK_ROWS:
                self._take(fresh, marks)
                fresh = []
        if fresh:
            self._take(fresh, marks)
        if more:
            marks = latest_marks([marks, *more])
            yield from self._release(marks)
        self.told.update((pack(marks), self.pieces))

    def _take(self, fresh: list[pa.Table], marks: pa.Table) -> None:
        rows = pa.concat_tables(fresh)
        frames = rows["frame_id"].to_numpy()
        late = frames <= covered_upto(rows["run_id"].to_numpy(), marks)
        stretches = frames // FRAMES
        for stretch in np.unique(stretches[~late]).tolist():
            self._keep(stretch, rows.filter(pa.array(~late & (stretches == stretch))))

    def _keep(self, stretch: int, rows: pa.Table) -> None:
        self.waiting.updateValue((stretch, self.pieces), (pack(rows.combine_chunks()),))
        self.pieces += 1

    def _release(self, marks: pa.Table) -> Iterator[pd.DataFrame]:
        pieces: dict[int, list[int]] = {}
        for stretch, piece in self.waiting.keys():
            pieces.setdefault(stretch, []).append(piece)
        for stretch in sorted(pieces):
            places = [(stretch, piece) for piece in sorted(pieces[stretch])]
            rows = pa.concat_tables([unpack(self.waiting.getValue(place)[0]) for place in places])
            complete = rows["frame_id"].to_numpy() <= covered_upto(rows["run_id"].to_numpy(), marks)
            if not complete.any():
                continue
            for place in places:
                self.waiting.removeKey(place)
            if not complete.all():
                self._keep(stretch, rows.filter(pa.array(~complete)))
            yield self.answer(rows.filter(pa.array(complete)))

    def answer(self, rows: pa.Table) -> pd.DataFrame:
        """What to emit for complete rows, which come in the order of their stretches."""
        return pd.DataFrame({"rows": [pack(rows.combine_chunks())]})

    def close(self) -> None:
        pass


class TrackedFrames(WaitingRows):
    """Person IDs for the frames of each run, once they are complete; the trackers of open runs wait in the state."""

    def __init__(self, make_tracker: Callable[[tuple], FrameMachine], out_columns: Sequence[str]):
        self.make_tracker, self.out_columns = make_tracker, list(out_columns)

    def init(self, handle: StatefulProcessorHandle) -> None:
        super().init(handle)
        self.trackers = handle.getValueState("trackers", "memory binary")

    def _release(self, marks: pa.Table) -> Iterator[pd.DataFrame]:
        self.memory = pickle.loads(self.trackers.get()[0]) if self.trackers.exists() else {}
        yield from super()._release(marks)
        ended = set(marks.filter(pa.array(marks["upto"].to_numpy() == END_OF_RUN))["run_id"].to_pylist())
        self.trackers.update((pickle.dumps({run: m for run, m in self.memory.items() if run not in ended}),))

    def answer(self, rows: pa.Table) -> pd.DataFrame:
        place = ["run_id", "frame_id", "det_idx"]
        ordered = rows.to_pandas().sort_values(place).drop_duplicates(place)
        runs = ordered["run_id"].to_numpy()
        first = np.flatnonzero(np.r_[True, runs[1:] != runs[:-1]])
        found = []
        for i, j in zip(first, [*first[1:], len(runs)]):
            run = int(runs[i])
            tracker = self.make_tracker((run,))
            vars(tracker).update(self.memory.get(run, {}))
            found += tracker.feed(ordered.iloc[i:j]) + tracker.finish()
            self.memory[run] = vars(tracker)
        return pd.DataFrame(found, columns=self.out_columns)


def _with_marks(rows: DataFrame, marks: DataFrame, slots: int) -> DataFrame:
    """Packed rows and marks in one stream; a run's frames are dealt over ``slots`` shares, and its marks reach all."""
    dealt = rows.where("run_id is not null and frame_id is not null").withColumn(
        "slot", F.floor(F.col("frame_id") / FRAMES) % slots)
    told = marks.where("run_id is not null and upto is not null").withColumn(
        "slot", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(slots - 1).cast("bigint"))))
    return packed(dealt, "rows").unionByName(packed(told, "marks"), allowMissingColumns=True)


def complete_rows(rows: DataFrame, marks: DataFrame) -> DataFrame:
    """The rows of a stream, each once a mark of its run covers its frame.

    They have run_id and frame_id, which rows need to be kept. All
    rows that one mark completes come in the same micro-batch, so a batch job can
    work on them, see ``start_batch_job``.
    """
    def unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data in batch["rows"].to_pylist():
                yield from unpack(data).to_batches()

    held = _with_marks(rows, marks, SLOTS).groupBy("share").transformWithStateInPandas(
        WaitingRows(), "rows binary", "append", "none")
    return held.mapInArrow(unpacked, rows.schema)


def tracked_frames(centres: DataFrame, marks: DataFrame, make_tracker: Callable[[tuple], FrameMachine],
                   out_schema: T.StructType) -> DataFrame:
    """Person IDs of boxes (run_id, frame_id, det_idx, cx, cy), frame by frame as marks complete them."""
    return _with_marks(centres, marks, 1).groupBy("share").transformWithStateInPandas(
        TrackedFrames(make_tracker, out_schema.names), out_schema, "append", "none")


def start_batch_job(complete: DataFrame, job: Callable[[DataFrame], DataFrame], path: str, checkpoint: str,
                    trigger: str | None = None, available_now: bool = False) -> StreamingQuery:
    """Run a batch job on the complete rows of each micro-batch; ``read_batches`` gives its results.

    The rows are staged first, so the job may read them as often as it likes, and it
    spreads a large run over tasks as it does in batch.
    """
    def step(batch: DataFrame, batch_id: int) -> None:
        rows = materialize(batch, "complete_rows")
        if not rows.isEmpty():
            write_batch(job(rows), path, batch_id)

    writer = complete.writeStream.outputMode("append").option("checkpointLocation", checkpoint).foreachBatch(step)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif trigger:
        writer = writer.trigger(processingTime=trigger)
    return writer.start()
