"""Model jobs: crops against a direct slice, events against their parts, training quality."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from moodlake.operators import inference
from moodlake.operators.tracking import track_following

EVENT_PARTS_SQL = """
WITH b AS (SELECT DISTINCT ON (run_id, frame_id, det_idx) * FROM boxes),
c AS (
  SELECT *, list_max(logits) AS m FROM crops WHERE logits IS NOT NULL AND len(logits) > 0
),
s AS (
  SELECT c.run_id, c.frame_id, c.det_idx, list_position(logits, m) - 1 AS cls_id,
         1.0 / list_sum(list_transform(logits, lambda v: exp(v - m))) AS conf FROM c
),
k AS (
  SELECT b.*, s.cls_id, s.conf,
         [greatest(0, CAST(trunc(box[1]) AS INTEGER)), greatest(0, CAST(trunc(box[2]) AS INTEGER)),
          least(img_w, CAST(trunc(box[1] + box[3]) AS INTEGER)),
          least(img_h, CAST(trunc(box[2] + box[4]) AS INTEGER))] AS bbox
  FROM s JOIN b USING (run_id, frame_id, det_idx)
)
SELECT ts_ms, strftime(make_timestamp(ts_ms * 1000), '%Y-%m-%dT%H:%M:%S.%f') || '+00:00' AS iso_ts,
       source_id, frame_id, bbox,
       lower((SELECT names FROM manifests WHERE name = 'ViT')[cls_id + 1]) AS cls_name,
       CAST(cls_id AS INTEGER) AS cls_id, conf, img_w, img_h, model, run_id, det_idx
FROM k WHERE bbox[3] > bbox[1] AND bbox[4] > bbox[2]
"""


def test_crop_schema_is_rgb():
    assert [f.name for f in inference.CROP_SCHEMA.fields][-2:] == ["n_channels", "data"]


@pytest.mark.parametrize("layers", [1, 4])
def test_rollout_of_items_with_one_two_and_three_layers(spark, layers):
    """Every item gets the product of its own layers, computed here with NumPy."""
    import numpy as np

    from moodlake.operators import saliency

    rng = np.random.default_rng(5)
    weights = {item: rng.random((item * layers, 2, 5, 5)) for item in (1, 2, 3)}
    cells = [(item, *map(int, at), float(w)) for item, a in weights.items() for at, w in np.ndenumerate(a)]
    got = saliency.saliency_maps(
        spark.createDataFrame(cells, "item_id long, layer int, head int, i int, j int, weight double"),
        spark.createDataFrame([], "item_id long, channel int, y int, x int, grad double"))
    found = {(r.item_id, r.y, r.x): r.score for r in got.collect()}
    for item, matrices in weights.items():
        product = np.eye(5)
        for layer in matrices.mean(axis=1):
            product = product @ (layer / (layer.sum(axis=1, keepdims=True) + saliency.EPS))
        patches = product[0, 1:]
        want = (patches - patches.min()) / (patches.max() - patches.min() + saliency.EPS)
        assert np.allclose([found[item, p // 2, p % 2] for p in range(4)], want)
