import pytest

from flowsentry.plans import profiling as q
from flowsentry.plans import profiling_sql as s
from flowsentry.plans import sampling

from .compare import assert_same

TABLES = ["flow_records", "ip_reputation", "model_config"]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def dirs(request, data_root, duck_factory):
    d = f"{data_root}/{request.param}"
    return d, duck_factory(d, TABLES)


@pytest.mark.parametrize("name, sql", [
    ("class_distribution", s.CLASS_DISTRIBUTION_SQL),
    ("second_highest_class", s.SECOND_HIGHEST_CLASS_SQL),
    ("flow_class_profile", s.FLOW_CLASS_PROFILE_SQL),
    ("recommend_balancing", s.RECOMMEND_BALANCING_SQL),
    ("remaining_classes", s.REMAINING_CLASSES_SQL),
    ("filter_classes", s.FILTER_CLASSES_SQL),
    ("inf_to_missing", s.INF_TO_MISSING_SQL),
    ("impute_mean", s.IMPUTE_MEAN_SQL),
    ("impute_mode", s.IMPUTE_MODE_SQL),
    ("preview_flows", s.PREVIEW_FLOWS_SQL),
    ("select_features", s.SELECT_FEATURES_SQL),
    ("distinct_counts", s.DISTINCT_COUNTS_SQL),
    ("dataset_stats", s.DATASET_STATS_SQL),
    ("feature_catalog", s.FEATURE_CATALOG_SQL),
])
def test_matches_sql(spark, dirs, name, sql):
    d, con = dirs
    assert_same(getattr(q, name)(spark, d), con, sql)


def test_dataset_stats(spark, sf001):
    r = q.dataset_stats(spark, sf001).collect()[0]
    assert (r.total_columns, r.numeric_columns, r.categorical_columns) == (31, 25, 5)
    assert r.total_rows == spark.read.parquet(f"{sf001}/flow_records.parquet").count()


def test_feature_catalog(spark, sf001, duck_factory):
    con = duck_factory(sf001, ["flow_records"])
    rows = q.feature_catalog(spark, sf001).collect()
    num = [r for r in rows if r.kind == "numeric"]
    cat = [r for r in rows if r.kind == "categorical"]
    assert len(num) == 25
    by_col = {}
    for r in cat:
        by_col.setdefault(r.name, []).append((r.value_index, r.value))
    for name, vals in by_col.items():
        vals.sort()
        assert [i for i, _ in vals] == list(range(len(vals)))
        assert [v for _, v in vals] == sorted(v for _, v in vals)
    want = con.execute(f"SELECT count(DISTINCT {s.STRIPPED_LABEL.replace('label', 'sensor')}) FROM flow_records").fetchone()[0]
    assert len(by_col["sensor"]) == want


def test_distinct_counts_exact_and_approx(spark, sf001, duck_factory):
    con = duck_factory(sf001, ["flow_records"])
    exact = {r.column_name: r.distinct_count for r in q.distinct_counts(spark, sf001).collect()}
    approx = {r.column_name: r.distinct_estimate for r in q.approx_distinct_counts(spark, sf001).collect()}
    for col, n in exact.items():
        typ = con.execute(f"SELECT typeof({col}) FROM flow_records LIMIT 1").fetchone()[0]
        cond = f"WHERE NOT isnan({col})" if typ == "DOUBLE" else ""
        want = con.execute(f"SELECT count(DISTINCT {col}) FROM flow_records {cond}").fetchone()[0]
        assert n == want, col
        assert abs(approx[col] - n) <= 0.05 * n, col


def test_prepare_training_table(spark, sf001):
    out = q.prepare_training_table(spark, sf001)
    rows = out.select("target_class", "label_index").distinct().collect()
    classes = sorted(r.target_class for r in rows)
    assert {r.target_class: r.label_index for r in rows} == {c: i for i, c in enumerate(classes)}
    assert out.count() == spark.read.parquet(f"{sf001}/flow_records.parquet").count()
    assert dict(out.dtypes)["flow_duration"] == "double"


@pytest.mark.parametrize("name, sql", [
    ("class_weights", s.CLASS_WEIGHTS_SQL),
    ("balance_report", s.BALANCE_REPORT_SQL),
    ("split_info", s.SPLIT_INFO_SQL),
])
def test_sampling_reports_match_sql(spark, dirs, name, sql):
    d, con = dirs
    assert_same(getattr(sampling, name)(spark, d), con, sql)


def test_prepare_training_table_matches_sql(spark, dirs):
    d, con = dirs
    df = q.prepare_training_table(spark, d)
    cols = df.columns
    sql = "SELECT " + ", ".join(cols) + " FROM (" + s.PREPARE_TRAINING_TABLE_SQL + ")"
    assert_same(df, con, sql)
