"""Hard negatives against scores computed one pair at a time."""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from dwell.llm.hard_negatives import bit_planes, hard_negatives, scores, subset_sums

SCHEMA = "vec_id long, embedding array<float>, label int, score string"


def brute_force(rows, anchors):
    whole = {}
    for i, vector, label, _ in sorted((r for r in rows if r[0] is not None and r[2] is not None and r[1] is not None
                                       and all(x is not None and math.isfinite(x) for x in r[1])), key=lambda r: (r[0], r[2], r[1])):
        whole.setdefault(i, (label, [math.floor(256 * float(np.float32(x))) for x in vector]))
    out = set()
    for a in (i for i in whole if anchors(i)):
        score = {i: sum(x * y for x, y in zip(whole[a][1], v[1])) for i, v in whole.items() if i != a}
        order = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in order if whole[i][0] == whole[a][0]][:5]:
            near = [i for i in order if whole[i][0] != whole[a][0] and Fraction(80 * score[p], 100) <= score[i] <= score[p]]
            out |= {(a, p, r, n, score[p], score[n]) for r, n in enumerate(near[:5], 1)}
    return out


@pytest.mark.parametrize("tile", [3, 16_384])
def test_equal_to_scoring_every_pair(spark, tile):
    rng = np.random.default_rng(5)
    vectors = rng.normal(0, 0.2, (300, 20)).astype(np.float32) + 0.15
    rows = [(i, [float(x) for x in v], int(rng.integers(0, 3)), "own column") for i, v in enumerate(vectors)]
    rows += [(1000 + i, rows[7][1], i % 2, None) for i in range(40)]  # one very common vector
    rows += [rows[3], rows[10], (10, rows[11][1], 2, None)]  # repeated rows and a repeated id
    rows += [(2000, None, 1, None), (2010, [1.0, None], 1, None), (2020, [float("nan")] * 20, 1, None), (2030, [float("inf")] * 20, 1, None)]
    rows += [(None, rows[5][1], 1, None), (2040, rows[5][1], None, None), (2050, [0.5] * 9, 1, None), (2060, [], 0, None), (2070, [900.0] * 20, 1, None)]
    got = hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0, tile=tile).collect()
    want = brute_force(rows, lambda i: i % 10 == 0)
    assert len(got) == len(want) > 300 and {tuple(r) for r in got} == want


def test_empty_table(spark):
    assert hard_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 10 == 0).count() == 0


@pytest.mark.parametrize("largest", [1, 300, 2**27])
def test_lookups_give_inner_products(largest):
    rng = np.random.default_rng(largest)
    a, b = rng.integers(-largest, largest + 1, (5, 16)), rng.integers(-largest, largest + 1, (9, 16))
    assert (scores(subset_sums(a), bit_planes(b)) == b @ a.T).all()
