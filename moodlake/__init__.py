"""moodlake: Spark jobs for the events that face-expression detectors emit.

Landing, refining and aggregating detection streams (Bronze, Silver, Gold),
tracking and smoothing people across frames, building training tables from
image and label files, and scoring and evaluating models, all as DataFrame
and Structured Streaming operators.
"""

__version__ = "0.1.0"
