import math
import random

import numpy as np
from pyspark.sql import functions as F

from flowsentry.llm.hard_negatives import encode, mine_hard_negatives, rotation, score_bounds

SCHEMA = "vec_id long, embedding array<double>, label int, id string, vector int, anchor string"


def by_hand(rows, every):
    """The definition, pair by pair."""
    usable = {}
    for key, vector, label, *_ in rows:
        if None in (key, vector, label) or any(x is None or not math.isfinite(x) for x in vector):
            continue
        usable[key] = min(usable.get(key, (label, vector)), (label, vector))
    whole = {k: (label, [math.floor(256 * x) for x in v]) for k, (label, v) in usable.items()}
    expected = []
    for anchor, (label, v) in whole.items():
        if anchor % every:
            continue
        scored = sorted((-sum(a * b for a, b in zip(v, w)), k, other) for k, (other, w) in whole.items())
        for positive, key, _ in [s for s in scored if s[2] == label and s[1] != anchor][:5]:
            fit = [s for s in scored if s[2] != label and -50 * positive <= -100 * s[0] <= -95 * positive]
            expected += [(anchor, key, i + 1, s[1], -positive, -s[0]) for i, s in enumerate(fit[:3])]
    return sorted(expected)


def test_equals_the_definition_on_odd_rows(spark):
    rng = random.Random(3)
    centres = [[rng.gauss(0, 1) for _ in range(12)] for _ in range(4)]
    near = lambda c: [x + rng.gauss(0, 0.5) for x in centres[c]]
    rows = [(i, near(i % 4), i % 3, "id", i, "a") for i in range(300)]
    rows += [(i, [0.5] * 12, 1, "id", i, None) for i in range(300, 360)]  # one very common vector: ties everywhere
    # made up for the test: repeated ids, missing values, short, empty and very long vectors
    rows += [rows[0], (10, near(2), 0, "id", 1, "a"), (400, None, 1, "", 0, ""), (401, near(0), None, "", 0, ""),
             (None, near(0), 1, "", 0, ""), (410, [1.0, None], 1, "", 0, ""), (420, [math.nan] * 12, 1, "", 0, ""),
             (430, [math.inf] * 12, 1, "", 0, ""), (440, [1.0, 2.0], 1, "", 0, ""), (450, [], 2, "", 0, "")]
    vectors = spark.createDataFrame(rows + [(460, [1e300] * 12, 1, "", 0, "")], SCHEMA).repartition(5)
    got = mine_hard_negatives(vectors, F.col("vec_id") % 10 == 0)
    names = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    assert got.columns == names
    assert sorted(map(tuple, got.collect())) == by_hand(rows, 10)
    assert mine_hard_negatives(vectors.limit(0), F.col("vec_id") % 10 == 0).count() == 0
    assert mine_hard_negatives(vectors, F.lit(None).cast("boolean")).count() == 0


def test_bounds_hold_every_score_and_leave_rows_out():
    rng = np.random.Generator(np.random.PCG64(1))
    for size in (3, 64, 100):
        rows = np.floor(rng.standard_normal((400, size)) * 50)
        turn = rotation(size)
        low, high = score_bounds(rows[:20] @ turn, encode(rows @ turn))
        scores = rows[:20] @ rows.T
        assert (low <= scores).all() and (scores <= high).all()
    # of rows in opposite directions, half are surely below the best
    centre = np.where(rng.standard_normal(64) > 0, 40, -40) @ rotation(64).T
    rows = np.floor(np.concatenate([centre + rng.standard_normal((50, 64)), -centre + rng.standard_normal((50, 64))]))
    low, high = score_bounds(rows[:5] @ rotation(64), encode(rows @ rotation(64)))
    assert (high[:, 50:] < low[:, :50].max(axis=1, keepdims=True)).all()
