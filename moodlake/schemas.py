"""Fixed schemas and defaults of the detection-event model."""

from __future__ import annotations

from pyspark.sql import types as T

# The eleven fields every producer writes, in file order. All are nullable:
# producers and transport may lose any of them.
EVENT_SCHEMA = T.StructType([
    T.StructField("ts_ms", T.LongType()),
    T.StructField("iso_ts", T.StringType()),
    T.StructField("source_id", T.StringType()),
    T.StructField("frame_id", T.LongType()),
    T.StructField("bbox", T.ArrayType(T.IntegerType())),
    T.StructField("cls_name", T.StringType()),
    T.StructField("cls_id", T.IntegerType()),
    T.StructField("conf", T.DoubleType()),
    T.StructField("img_w", T.IntegerType()),
    T.StructField("img_h", T.IntegerType()),
    T.StructField("person_id", T.IntegerType()),
])

EVENT_FIELDS = [f.name for f in EVENT_SCHEMA.fields]

# Silver keeps detections at or above this confidence.
MIN_CONF = 0.35

# Gold windows: 30 s long, a new one every 10 s, closed 2 minutes of event
# time behind the newest event.
WINDOW_SIZE = "30 seconds"
WINDOW_SLIDE = "10 seconds"
WINDOW_SIZE_MS = 30_000
WINDOW_SLIDE_MS = 10_000
WATERMARK_DELAY = "2 minutes"
WATERMARK_DELAY_MS = 120_000

# Trigger intervals of the three streaming layers.
BRONZE_TRIGGER = "10 seconds"
SILVER_TRIGGER = "10 seconds"
GOLD_TRIGGER = "20 seconds"

# Label a frame gets when nobody is seen, and the label whose display
# ordinal stands in for labels without display attributes.
DEFAULT_MOOD = "neutral"

# Smoothing and alert parameters of the first producer.
VOTE_FRAMES = 5
CHANGE_COOLDOWN_MS = 1000
PERSIST_MS = 2000

# Tracker thresholds: following tracker (previous frame) and anchored
# tracker (first position of each track), in pixels, strict.
FOLLOW_MAX_DIST = 100.0
ANCHOR_MAX_DIST = 120.0

# Fixed metadata of the training table.
TRAIN_HEIGHT = 224
TRAIN_WIDTH = 224
TRAIN_CHANNELS = 3
SPLITS = ["train", "valid", "test"]
