"""Model jobs over tables: detection, cropping, classification and event assembly.

Models are supplied by the caller as a zero-argument loader, called once per
task on the executors, so weights are never shipped through the driver. The
work around a model (joins, clipping, softmax, tracking) stays in Spark
expressions; only the model call and pixel slicing run in pandas over Arrow
batches.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from moodlake.functions.boxes import clip_xywh, non_empty
from moodlake.functions.vectors import argmax_first, softmax_max
from moodlake.operators.tracking import track_following
from moodlake.operators.vocabulary import model_names

FRAME_KEYS = ["run_id", "frame_id"]
BOX_KEYS = ["run_id", "frame_id", "det_idx"]

CROP_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("frame_id", T.LongType()),
    T.StructField("det_idx", T.IntegerType()),
    T.StructField("height", T.IntegerType()),
    T.StructField("width", T.IntegerType()),
    T.StructField("n_channels", T.IntegerType()),
    T.StructField("data", T.BinaryType()),
])

DETECTION_SCHEMA = T.StructType([
    T.StructField("source_id", T.StringType()),
    T.StructField("model", T.StringType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("frame_id", T.LongType()),
    T.StructField("ts_ms", T.LongType()),
    T.StructField("det_idx", T.IntegerType()),
    T.StructField("box", T.ArrayType(T.DoubleType())),
    T.StructField("img_w", T.IntegerType()),
    T.StructField("img_h", T.IntegerType()),
    T.StructField("cls_id", T.IntegerType()),
    T.StructField("conf", T.DoubleType()),
])


def pixels(data: bytes, height: int, width: int, channels: int) -> np.ndarray:
    """Raw row-major bytes as a ``height x width x channels`` array."""
    return np.frombuffer(data, dtype=np.uint8).reshape(height, width, channels)


def _cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        out = []
        for r in pdf.itertuples(index=False):
            img = pixels(r.data, int(r.height), int(r.width), int(r.n_channels))
            for box in r.cuts:
                x1, y1, x2, y2 = (int(v) for v in box["corners"])
                crop = img[y1:y2, x1:x2, :3][:, :, ::-1]
                out.append((r.run_id, r.frame_id, box["det_idx"], y2 - y1, x2 - x1, 3,
                            np.ascontiguousarray(crop).tobytes()))
        yield pd.DataFrame(out, columns=CROP_SCHEMA.fieldNames())


def crop_regions(frames: DataFrame, boxes: DataFrame) -> DataFrame:
    """RGB crops of every non-empty clipped box from frames that archived pixels.

    A frame's boxes are gathered first, so its pixels travel once and all its crops
    are cut in one call. Frames are unique by ``(run_id, frame_id)``.
    """
    stored = frames.filter(F.col("data").isNotNull())
    size = stored.select(*FRAME_KEYS, "width", "height")
    cuts = (boxes.select(*BOX_KEYS, "box").dropDuplicates(BOX_KEYS).join(size, FRAME_KEYS)
            .withColumn("corners", clip_xywh("box", "width", "height"))
            .filter(non_empty(F.col("corners")))
            .groupBy(*FRAME_KEYS).agg(F.collect_list(F.struct("det_idx", "corners")).alias("cuts")))
    return (stored.select(*FRAME_KEYS, "height", "width", "n_channels", "data").join(cuts, FRAME_KEYS)
            .mapInPandas(_cut, CROP_SCHEMA))


def assemble_events(boxes: DataFrame, crops: DataFrame, manifests: DataFrame,
                    vocabulary: str = "ViT") -> DataFrame:
    """Eleven-field events from raw boxes and classified crops, as a producer writes them.

    The person ID is the following tracker's over all boxes of the run, so
    it is computed on the boxes table before the crops narrow it down.
    """
    names = model_names(manifests, vocabulary)
    box = boxes.dropDuplicates(BOX_KEYS)
    ids = track_following(box)
    scored = (crops.filter(F.col("logits").isNotNull() & (F.size("logits") > 0))
              .select(*BOX_KEYS, argmax_first("logits").alias("cls_id"),
                      softmax_max("logits").alias("conf")))
    corners = clip_xywh("box", "img_w", "img_h")
    joined = (scored.join(box.select(*BOX_KEYS, "source_id", "model", "ts_ms", "box",
                                     "img_w", "img_h"), BOX_KEYS)
              .withColumn("bbox", corners)
              .filter(non_empty(F.col("bbox")))
              .join(ids, BOX_KEYS, "left"))
    iso = F.date_format(F.timestamp_millis("ts_ms"), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'+00:00'")
    return joined.select(
        "ts_ms", iso.alias("iso_ts"), "source_id", "frame_id", "bbox",
        F.lower(F.try_element_at(names, F.col("cls_id") + 1)).alias("cls_name"),
        "cls_id", "conf", "img_w", "img_h", "person_id", "model", "run_id", "det_idx")


def detect_frames(frames: DataFrame, load_detector: Callable[[], Callable]) -> DataFrame:
    """Run a caller's detector on every frame that archived pixels.

    ``load_detector()`` is called once per task and returns
    ``detect(image) -> list[(box, cls_id, conf)]`` for a BGR image array,
    with ``box = [x, y, w, h]`` and class and confidence optional (None).
    Boxes keep the detector's order as ``det_idx``. Frames are unique by ``(run_id, frame_id)``.
    """
    cols = ["source_id", "model", "run_id", "frame_id", "ts_ms", "height", "width",
            "n_channels", "data"]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        detect = load_detector()
        for pdf in batches:
            out = []
            for r in pdf.itertuples(index=False):
                img = pixels(r.data, int(r.height), int(r.width), int(r.n_channels))
                for k, (box, cls_id, conf) in enumerate(detect(img)):
                    out.append((r.source_id, r.model, r.run_id, r.frame_id, r.ts_ms, k,
                                [float(v) for v in box], int(r.width), int(r.height),
                                cls_id, conf))
            yield pd.DataFrame(out, columns=DETECTION_SCHEMA.fieldNames())

    stored = frames.filter(F.col("data").isNotNull())
    return stored.select(*cols).mapInPandas(run, DETECTION_SCHEMA)


def classify_rows(rows: DataFrame, load_model: Callable[[], Callable], input_cols: list[str],
                  batch_size: int = 256, out_col: str = "logits") -> DataFrame:
    """Score rows in batches with a caller's classifier; adds ``logits`` per row.

    ``load_model()`` is called once per task and returns
    ``predict(batch: pandas.DataFrame) -> sequence of logit lists``.
    """
    schema = T.StructType(rows.schema.fields + [
        T.StructField(out_col, T.ArrayType(T.DoubleType()))])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        predict = load_model()
        for pdf in batches:
            for start in range(0, len(pdf), batch_size):
                part = pdf.iloc[start:start + batch_size].copy()
                part[out_col] = [list(map(float, v)) for v in predict(part[input_cols])]
                yield part

    return rows.mapInPandas(run, schema)
