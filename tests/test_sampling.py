import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from flowsentry.functions.classes import training_class_of
from flowsentry.plans import sampling as q

def _flows(spark, d):
    return spark.read.parquet(f"{d}/flow_records.parquet")


def _class_counts(spark, d):
    df = _flows(spark, d).select(training_class_of("label").alias("c"))
    return {r.c: r["count"] for r in df.groupBy("c").count().collect()}


def _multiset(df, cols):
    return Counter(tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in r)
                   for r in df.select(*cols).collect())


@pytest.mark.parametrize("where", ["sf0.01", "odd"])
def test_split_sizes_exact_and_repeatable(spark, data_root, where):
    d = f"{data_root}/{where}"
    src = _flows(spark, d)
    n = src.count()
    out = q.train_val_test_split(spark, d)
    sizes = {r.split: r["count"] for r in out.groupBy("split").count().collect()}
    from decimal import Decimal, ROUND_CEILING
    held = int((Decimal("0.3") * n).to_integral_value(rounding=ROUND_CEILING))
    test = math.ceil(held / 2)
    assert sizes == {"train": n - held, "validation": held - test, "test": test}
    assert _multiset(out.drop("split"), src.columns) == _multiset(src, src.columns)
    again = q.train_val_test_split(spark, d)
    assert _multiset(again, again.columns) == _multiset(out, out.columns)


def test_split_clamps_test_size():
    from flowsentry.operators.sampling import held_out_sizes
    assert held_out_sizes(100, 0.9) == (50, 25, 25)
    assert held_out_sizes(100, "abc") == (70, 15, 15)
    assert held_out_sizes(100, 0.01) == (90, 5, 5)
    assert held_out_sizes(7, 0.3) == (4, 1, 2)


def test_split_info(spark, sf001):
    n = _flows(spark, sf001).count()
    rows = {round(r.test_size, 2): r for r in q.split_info(spark, sf001).collect()}
    assert len(rows) == 9
    from decimal import Decimal, ROUND_CEILING
    for t, r in rows.items():
        held = int((Decimal(str(t)) * n).to_integral_value(rounding=ROUND_CEILING))
        assert (r.train_size, r.validation_size, r.test_rows) == (n - held, held - (held + 1) // 2, (held + 1) // 2)
    assert rows[0.15].split_ratio == "85% / 8% / 8%"
    assert rows[0.25].split_ratio == "75% / 12% / 12%"
    assert rows[0.3].split_ratio == "70% / 15% / 15%"


@pytest.mark.parametrize("where", ["sf0.01", "odd"])
def test_class_weights_law(spark, data_root, where):
    d = f"{data_root}/{where}"
    rows = q.class_weights(spark, d).collect()
    n = _flows(spark, d).count()
    assert abs(sum(r.n_class * r.weight for r in rows) - n) < 1e-6 * n
    assert {r["class"]: r.n_class for r in rows} == _class_counts(spark, d)


def _per_class(df):
    return {r["class"]: r["count"] for r in df.groupBy("class").count().collect()}


@pytest.mark.parametrize("where", ["sf0.01", "odd"])
def test_caps_exact_sizes_and_sub_multiset(spark, data_root, where):
    d = f"{data_root}/{where}"
    counts = _class_counts(spark, d)
    src = _flows(spark, d)
    src_ms = _multiset(src, src.columns)
    m = min(counts.values())
    ordered = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))
    second = ordered[1][1] if len(ordered) > 1 else ordered[0][1]
    expect = {
        "cap_per_class": {c: min(n, 1000) for c, n in counts.items()},
        "ratio_per_class": {c: min(n, max(n // 10, 10)) for c, n in counts.items()},
        "cap_at_twice_minority": {c: min(n, 2 * m) for c, n in counts.items()},
        "random_undersample": {c: m for c in counts},
        "downsample_majority": {c: (second if c == ordered[0][0] else n) for c, n in counts.items()},
    }
    for name, want in expect.items():
        out = getattr(q, name)(spark, d)
        assert _per_class(out) == want, name
        got = _multiset(out.drop("class"), src.columns)
        assert all(src_ms[k] >= v for k, v in got.items()), name
        if name == "random_undersample":
            assert _multiset(getattr(q, name)(spark, d), out.columns) == _multiset(out, out.columns)


def test_balance_report(spark, sf001):
    rows = q.balance_report(spark, sf001).collect()
    counts = _class_counts(spark, sf001)
    assert {r["class"]: r.before for r in rows} == counts
    assert abs(sum(r.after_percent for r in rows) - 100) < 1e-9
    top = max(rows, key=lambda r: r.before)
    assert top.after == sorted(counts.values())[-2]


@pytest.mark.parametrize("where", ["sf0.01", "odd"])
def test_stratified_folds(spark, data_root, where):
    d = f"{data_root}/{where}"
    out = q.stratified_folds(spark, d)
    assert out.count() == _flows(spark, d).count()
    sizes = {}
    for r in out.groupBy("class", "fold").count().collect():
        sizes.setdefault(r["class"], {})[r.fold] = r["count"]
    counts = _class_counts(spark, d)
    for c, per in sizes.items():
        full = [per.get(f, 0) for f in range(5)]
        assert sum(full) == counts[c]
        assert max(full) - min(full) <= 1


def test_segments_on_skewed_groups(spark):
    """One group holding most rows, repeated rows and tiny groups: exact cut sizes."""
    from flowsentry.operators.sampling import take_per_group
    from flowsentry.functions.random import row_hash
    rows = [("big", i % 7) for i in range(20000)] + [("small", 1)] * 3 + [("one", 0)]
    df = spark.createDataFrame(rows, "g string, v int").withColumn("k", F.monotonically_increasing_id())
    df = df.withColumn("r", row_hash(7, "k"))
    keep = spark.createDataFrame([("big", 12345), ("small", 2), ("one", 5)], "g string, keep long")
    out = take_per_group(df, ["g"], keep, "r", "k")
    assert {r.g: r["count"] for r in out.groupBy("g").count().collect()} == {"big": 12345, "small": 2, "one": 1}
