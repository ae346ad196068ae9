"""Reports over saved bundles and scored runs, against DuckDB and plain Python."""

from collections import Counter

import pytest

from flowsentry.plans import bundles, evaluation, profiling

from .compare import assert_same

LATEST_BUNDLES_SQL = """
SELECT name, model, version, features, validation_accuracy, test_accuracy FROM model_bundles
QUALIFY row_number() OVER (PARTITION BY name ORDER BY saved_at DESC, bundle_id DESC) = 1"""


def test_latest_bundles(spark, sf001, duck_factory):
    assert_same(bundles.list_model_bundles(spark, sf001), duck_factory(sf001, ["model_bundles"]), LATEST_BUNDLES_SQL)


def test_bundle_report(spark, sf001):
    rows = {r.name: r for r in bundles.load_model_report(spark, sf001).collect()}
    complete = [r for r in rows.values() if not r.missing]
    assert complete and len(complete) < len(rows)
    for r in complete:
        assert len(r.kinds) == len(r.categories) == len(r.features)
        assert all((k == "categorical") == (c is not None) for k, c in zip(r.kinds, r.categories))
        assert r.test_text == "N/A" or r.test_text.endswith("%")
    assert bundles.load_model_report(spark, sf001, complete[0].name).count() == 1
    lacking = next(r.name for r in rows.values() if r.missing)
    for name in (lacking, "never saved"):
        with pytest.raises(ValueError):
            bundles.load_model_report(spark, sf001, name)


def test_catalog_counts_bundles(spark, sf001):
    saved = Counter(r.model for r in bundles.list_model_bundles(spark, sf001).collect())
    rows = bundles.model_catalog(spark, sf001).collect()
    assert len(rows) == 9 and all(r.saved_bundles == saved[r.model] for r in rows)


def test_class_quality_agrees_with_weighted_f1(spark, sf001):
    total = Counter()
    for r in evaluation.class_quality_report(spark, sf001).collect():
        total[r.run_id, r.split] += r.support * r.f1
    for r in evaluation.evaluate_model_runs(spark, sf001).collect():
        assert total[r.run_id, r.split] / r.rows == pytest.approx(r.weighted_f1)


def test_display_rows_hold_the_matrix(spark, sf001):
    cells = evaluation.confusion_matrix(spark, sf001).collect()
    shown = evaluation.confusion_display(spark, sf001).collect()
    assert sum(map(sum, (r.counts for r in shown))) == sum(c.n for c in cells)
    assert all(len(r.row_label) <= 13 and len(r.column_labels) == len(r.counts) >= r.row_no for r in shown)
    with pytest.raises(ValueError):
        evaluation.confusion_display(spark, sf001, model="no such model")


def test_margin_auc(spark, sf001):
    got = {(r.run_id, r.split): r for r in evaluation.svm_margin_auc(spark, sf001).collect()}
    rows = {}
    for r in spark.read.parquet(f"{sf001}/svm_scores.parquet").filter("actual IS NOT NULL").collect():
        rows.setdefault((r.run_id, r.split), []).append(r)
    assert got.keys() == rows.keys()
    for key, scored in rows.items():
        if len(scored[0].classes) > 2:
            assert got[key].auc is None
            continue
        good = [r.margins[1] for r in scored if r.actual == r.classes[1]]
        bad = [r.margins[1] for r in scored if r.actual != r.classes[1]]
        wins = sum((a > b) + (a == b) / 2 for a in good for b in bad)
        assert got[key].auc == (pytest.approx(wins / len(good) / len(bad)) if good and bad else None)


def test_ratio_text(spark, sf001):
    for r in profiling.ratio_display_text(spark, sf001).collect():
        share = 100 * r.ratio
        assert r.ratio_text.startswith(f"{share:.1f}%" if share >= 1 else f"{share:.2f}%" if share >= 0.01 else f"{share:.2e}"[:4])
