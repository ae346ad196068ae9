import pytest

from flowsentry.plans import evaluation as q
from flowsentry.plans import evaluation_sql as s

from .compare import assert_same


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def dirs(request, data_root, duck_factory):
    d = f"{data_root}/{request.param}"
    return d, duck_factory(d, ["model_scores", "model_config", "flow_records"])


@pytest.mark.parametrize("name, sql", [
    ("confusion_matrix", s.CONFUSION_MATRIX_SQL),
    ("confusion_row_percent", s.CONFUSION_ROW_PERCENT_SQL),
    ("binary_auc", s.BINARY_AUC_SQL),
    ("evaluate_model_runs", s.EVALUATE_MODEL_RUNS_SQL),
    ("flow_verdicts", s.FLOW_VERDICTS_SQL),
    ("top_probabilities", s.TOP_PROBABILITIES_SQL),
    ("metrics_table", s.METRICS_TABLE_SQL),
    ("validate_model_configs", s.VALIDATE_MODEL_CONFIGS_SQL),
])
def test_matches_sql(spark, dirs, name, sql):
    d, con = dirs
    assert_same(getattr(q, name)(spark, d), con, sql)


def test_metrics_table_text(spark, dirs):
    d, _ = dirs
    vals = {(r.run_id, r.split): r for r in q.evaluate_model_runs(spark, d).collect()}
    for r in q.metrics_table(spark, d).collect():
        v = vals[(r.run_id, r.split)]
        for got, x in [(r.accuracy_text, v.accuracy), (r.f1_text, v.weighted_f1), (r.auc_text, v.auc)]:
            assert got == ("N/A" if x is None else f"{x * 100:.2f}%")


def test_validate_model_configs(spark, dirs):
    d, _ = dirs
    rows = {r.version: r for r in q.validate_model_configs(spark, d).collect()}
    assert rows["4.0"].status == "ok" and rows["4.0"].n_features == 8
    assert rows["5.0-rc1"].status == "missing_features"
    assert rows["4.1"].best_model == "random_forest"
    assert all(r.classes_sorted in (True, False) for r in rows.values())


def test_rank_auc_against_brute_force(spark):
    """AUC from running sums equals the pairwise definition, ties counting half."""
    import random
    from flowsentry.operators.evaluate import rank_auc
    rnd = random.Random(3)
    rows = []
    for g in range(3):
        for _ in range(300 if g else 5):
            rows.append((g, float(rnd.choice([0.1, 0.2, 0.5, rnd.random()])), rnd.random() < 0.3))
    rows.append((3, 0.5, True))  # a group without negatives
    df = spark.createDataFrame(rows, "g int, score double, positive boolean")
    got = {r.g: r.auc for r in rank_auc(df, ["g"]).collect()}
    for g in range(3):
        pos = [s for gg, s, p in rows if gg == g and p]
        neg = [s for gg, s, p in rows if gg == g and not p]
        want = sum((a > b) + 0.5 * (a == b) for a in pos for b in neg) / (len(pos) * len(neg))
        assert got[g] == pytest.approx(want, abs=1e-12)
    assert got[3] is None
