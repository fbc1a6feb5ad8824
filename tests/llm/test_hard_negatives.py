"""Hard negatives against a plain search through all pairs."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from demandcast.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, id string, score int"


def plain_search(rows, positives, negatives, low, high):
    usable = {}
    for name, vector, label, *_ in rows:
        if label is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector):
            usable[name] = [math.floor(256 * float(np.float32(x))) for x in vector], label
    found = set()
    for anchor in (n for n in usable if n % 3 == 0):
        own, label = usable[anchor]
        scores = sorted((-sum(a * b for a, b in zip(own, v)), n, other) for n, (v, other) in usable.items() if n != anchor)
        for aim, positive, _ in [s for s in scores if s[2] == label][:positives]:
            fitting = [s for s in scores if s[2] != label and low * -aim <= 100 * -s[0] <= high * -aim][:negatives]
            found |= {(anchor, positive, rank, n, -aim, -score) for rank, (score, n, _) in enumerate(fitting, 1)}
    return found


@pytest.mark.parametrize("block", [8192, 40])
def test_mined_rows_equal_a_plain_search(spark, monkeypatch, block):
    monkeypatch.setattr(hard_negatives, "_BLOCK_ROWS", block)
    rng = np.random.default_rng(3)
    centres = rng.normal(0, 0.4, (3, 9))
    rows = [(n, (centres[n % 3] + rng.normal(0, 0.3, 9)).tolist(), int(rng.integers(0, 3)), "x", 1) for n in range(300)]
    rows += [(n, rows[7][1], n % 2, "x", 1) for n in range(300, 360)]  # one vector that many rows share
    rows += [
        (1000, None, 1, None, 1), (1002, [float("nan")] * 9, 1, "x", 1), (1005, [float("inf")] + [0.0] * 8, 0, "x", 1),
        (1008, [None] + [0.1] * 8, 1, "x", 1), (1011, rows[0][1], None, "x", 1), (1014, [0.0] * 9, 2, "x", 1), (1017, [0.5, 0.5], 1, "x", 1), (1020, [], 1, "x", 1),
    ]
    table = spark.createDataFrame(rows, SCHEMA).repartition(5)
    for positives, negatives, low, high in [(5, 3, 50, 95), (2, 7, 10, 100)]:
        got = hard_negatives.mine_negatives(table, F.col("vec_id") % 3 == 0, positives=positives, negatives=negatives, low=low, high=high)
        assert {tuple(r) for r in got.collect()} == plain_search(rows, positives, negatives, low, high)


def test_wide_and_narrow_fields_give_exact_products():
    rng = np.random.default_rng(1)
    for reach in (1, 135, 40_000, 10_000_000):
        rows, anchors = rng.integers(-reach, reach + 1, (11, 6)), rng.integers(-reach, reach + 1, (4, 6))
        width = (2 * reach * 6 * reach).bit_length() + 1
        words = hard_negatives.pack_rows(rows, reach, width)
        assert words.shape[1] == -(-11 // (64 // width))
        assert (hard_negatives.packed_scores(anchors, words, 11, reach, width) == anchors @ rows.T).all()


def test_no_rows_and_too_large_components(spark):
    anchors = F.col("vec_id") % 3 == 0
    assert hard_negatives.mine_negatives(spark.createDataFrame([], SCHEMA), anchors).count() == 0
    assert hard_negatives.mine_negatives(spark.createDataFrame([(3, [0.5], 1, "x", 1)], SCHEMA), anchors).count() == 0
    with pytest.raises(ValueError, match="64 bits"):
        hard_negatives.mine_negatives(spark.createDataFrame([(3, [1e9], 1, "x", 1)], SCHEMA), anchors)
