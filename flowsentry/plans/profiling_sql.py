"""DuckDB statements that state what the profiling queries return.

They run over the same parquet tables registered as views and serve as an
independent statement of each query's result in the tests.
"""

# Outer white space as stripped from labels (same class as flowsentry.functions.text).
_WS = r"[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
STRIPPED_LABEL = f"regexp_replace(label, '^{_WS}+|{_WS}+$', '', 'g')"

CLASS_DISTRIBUTION_SQL = f"""
WITH c AS (SELECT {STRIPPED_LABEL} AS class FROM flow_records),
t AS (SELECT count(*) AS total FROM flow_records),
g AS (SELECT class, count(*) AS n FROM c WHERE class IS NOT NULL GROUP BY class)
SELECT class, CAST(n AS BIGINT) AS n, n * 100.0 / total AS percent,
       CAST(row_number() OVER (ORDER BY n DESC, class) AS INTEGER) AS rank
FROM g, t
"""

SECOND_HIGHEST_CLASS_SQL = f"""
WITH g AS (SELECT {STRIPPED_LABEL} AS class, count(*) AS n FROM flow_records
           WHERE label IS NOT NULL GROUP BY 1),
r AS (SELECT class, n, row_number() OVER (ORDER BY n DESC, class) AS rk FROM g)
SELECT max(CASE WHEN rk = 1 THEN class END) AS majority_class,
       CAST(max(CASE WHEN rk = 1 THEN n END) AS BIGINT) AS majority_count,
       CAST(max(CASE WHEN rk = 2 THEN n END) AS BIGINT) AS second_count
FROM r
"""

_RECOMMEND_CASE = """
CASE
 WHEN minority_count < 6 AND ratio < 0.1 THEN ['class_weight', 'random_undersample']
 WHEN ratio >= 0.5 THEN ['none', 'class_weight']
 WHEN num_classes > 10 AND ratio < 0.01 THEN ['class_weight', 'smote_enn', 'random_undersample']
 WHEN num_classes > 2 AND size_category = 'very_large' AND ratio < 0.1 THEN ['smote_enn', 'class_weight', 'smote_tomek', 'adasyn']
 WHEN num_classes > 2 AND size_category = 'large' AND ratio < 0.1 THEN ['smote', 'class_weight', 'smote_enn', 'adasyn']
 WHEN num_classes > 2 AND size_category IN ('large', 'very_large') THEN ['class_weight', 'smote', 'adasyn']
 WHEN num_classes > 2 THEN ['class_weight', 'smote']
 WHEN size_category = 'small' THEN ['class_weight', 'smote']
 WHEN size_category = 'very_large' AND ratio < 0.1 THEN ['smote_enn', 'class_weight', 'random_undersample', 'smote_tomek']
 WHEN size_category = 'very_large' THEN ['class_weight', 'smote', 'random_undersample']
 WHEN dimensionality = 'high' THEN ['class_weight', 'random_undersample']
 WHEN ratio >= 0.1 AND size_category = 'medium' THEN ['smote', 'class_weight', 'adasyn']
 WHEN ratio >= 0.1 THEN ['class_weight', 'smote', 'smote_enn']
 WHEN ratio >= 0.01 AND dimensionality = 'low' THEN ['borderline_smote', 'smote_enn', 'adasyn', 'class_weight']
 WHEN ratio >= 0.01 THEN ['smote_enn', 'class_weight', 'borderline_smote']
 ELSE ['smote_enn', 'smote_tomek', 'class_weight', 'adasyn']
END"""

_PROFILE_BODY = f"""
WITH c AS (SELECT {{group_sel}} {STRIPPED_LABEL} AS class FROM flow_records),
g AS (SELECT {{group_sel}} class, count(*) AS n FROM c GROUP BY ALL),
a AS (
  SELECT {{group_sel}} sum(n) AS total_rows, count(class) AS num_classes,
         arg_min(class, (-n, class)) FILTER (WHERE class IS NOT NULL) AS majority_class,
         max(n) FILTER (WHERE class IS NOT NULL) AS majority_count,
         arg_min(class, (n, class)) FILTER (WHERE class IS NOT NULL) AS minority_class,
         min(n) FILTER (WHERE class IS NOT NULL) AS minority_count
  FROM g GROUP BY ALL),
b AS (
  SELECT *, minority_count::DOUBLE / majority_count AS ratio, 30 AS num_features FROM a),
d AS (
  SELECT *,
    CASE WHEN ratio >= 0.5 THEN 'mild' WHEN ratio >= 0.1 THEN 'moderate'
         WHEN ratio >= 0.01 THEN 'severe' ELSE 'extreme' END AS severity,
    CASE WHEN total_rows < 1000 THEN 'small' WHEN total_rows < 10000 THEN 'medium'
         WHEN total_rows < 100000 THEN 'large' ELSE 'very_large' END AS size_category,
    'medium' AS dimensionality
  FROM b),
e AS (SELECT *, {_RECOMMEND_CASE} AS rec FROM d)
"""

FLOW_CLASS_PROFILE_SQL = _PROFILE_BODY.replace("{group_sel}", "") + """
SELECT CAST(total_rows AS BIGINT) AS total_rows, CAST(num_classes AS INTEGER) AS num_classes,
       majority_class, CAST(majority_count AS BIGINT) AS majority_count,
       minority_class, CAST(minority_count AS BIGINT) AS minority_count, ratio, severity,
       size_category, CAST(num_features AS INTEGER) AS num_features, dimensionality,
       num_classes > 2 AS is_multiclass, rec[1] AS recommended, rec[2:] AS alternatives
FROM e
"""

RECOMMEND_BALANCING_SQL = _PROFILE_BODY.replace("{group_sel}", "sensor,") + """
SELECT sensor, CAST(num_classes AS INTEGER) AS num_classes, CAST(total_rows AS BIGINT) AS total_rows,
       ratio, rec[1] AS recommended, rec[2:] AS alternatives
FROM e
"""

REMAINING_CLASSES_SQL = f"""
SELECT DISTINCT {STRIPPED_LABEL} AS class FROM flow_records
WHERE {STRIPPED_LABEL} IS NULL OR {STRIPPED_LABEL} NOT IN ('Infiltration', 'Web-Injection')
"""

FILTER_CLASSES_SQL = f"""
SELECT * FROM flow_records
WHERE {STRIPPED_LABEL} IS NULL OR {STRIPPED_LABEL} NOT IN ('Infiltration', 'Web-Injection')
"""

PREVIEW_FLOWS_SQL = """
SELECT * FROM flow_records
ORDER BY ts NULLS FIRST, flow_id NULLS FIRST, src_ip NULLS FIRST, src_port NULLS FIRST,
  dst_ip NULLS FIRST, dst_port NULLS FIRST, protocol NULLS FIRST, sensor NULLS FIRST,
  flow_duration NULLS FIRST, tot_fwd_pkts NULLS FIRST, tot_bwd_pkts NULLS FIRST,
  totlen_fwd_bytes NULLS FIRST, totlen_bwd_bytes NULLS FIRST, fwd_pkt_len_max NULLS FIRST,
  fwd_pkt_len_mean NULLS FIRST, bwd_pkt_len_max NULLS FIRST, bwd_pkt_len_mean NULLS FIRST,
  bwd_pkt_len_std NULLS FIRST, bwd_seg_size_avg NULLS FIRST, subflow_bwd_bytes NULLS FIRST,
  pkt_len_mean NULLS FIRST, pkt_len_std NULLS FIRST, flow_bytes_per_s NULLS FIRST,
  flow_pkts_per_s NULLS FIRST, syn_flag_count NULLS FIRST, ack_flag_count NULLS FIRST,
  fwd_psh_flags NULLS FIRST, bwd_avg_bulk_rate NULLS FIRST, init_win_bytes_fwd NULLS FIRST,
  attempted_category NULLS FIRST, label NULLS FIRST
LIMIT 10
"""

# The 22 measurement columns of the flow table, in table order.
FEATURES = ["flow_duration", "tot_fwd_pkts", "tot_bwd_pkts", "totlen_fwd_bytes", "totlen_bwd_bytes",
            "fwd_pkt_len_max", "fwd_pkt_len_mean", "bwd_pkt_len_max", "bwd_pkt_len_mean",
            "bwd_pkt_len_std", "bwd_seg_size_avg", "subflow_bwd_bytes", "pkt_len_mean", "pkt_len_std",
            "flow_bytes_per_s", "flow_pkts_per_s", "syn_flag_count", "ack_flag_count", "fwd_psh_flags",
            "bwd_avg_bulk_rate", "init_win_bytes_fwd", "attempted_category"]


def _finite(c: str) -> str:
    return f"CASE WHEN isfinite(CAST({c} AS DOUBLE)) THEN CAST({c} AS DOUBLE) END"


INF_TO_MISSING_SQL = ("SELECT flow_id, ts, " + ", ".join(f"{_finite(c)} AS {c}" for c in FEATURES)
                      + ", label FROM flow_records")

IMPUTE_MEAN_SQL = ("WITH m AS (SELECT " + ", ".join(f"coalesce(avg({_finite(c)}), 0) AS m_{c}" for c in FEATURES)
                   + " FROM flow_records) SELECT flow_id, ts, "
                   + ", ".join(f"coalesce({_finite(c)}, m_{c}) AS {c}" for c in FEATURES)
                   + ", label FROM flow_records, m")

_REP_WS = r"regexp_replace({c}, '^" + _WS + "+|" + _WS + "+$', '', 'g')"
_REP_COLS = ["country_code", "domain", "usage_type", "isp"]

IMPUTE_MODE_SQL = (
    "WITH s AS (SELECT ip_address, fetched_at, "
    + ", ".join(_REP_WS.replace("{c}", c) + f" AS {c}" for c in _REP_COLS)
    + " FROM ip_reputation), "
    + ", ".join(f"m_{c} AS (SELECT {c} AS v FROM s WHERE {c} IS NOT NULL GROUP BY {c} "
                f"ORDER BY count(*) DESC, {c} LIMIT 1)" for c in _REP_COLS)
    + " SELECT ip_address, fetched_at, "
    + ", ".join(f"coalesce({c}, (SELECT v FROM m_{c}), 'unknown') AS {c}" for c in _REP_COLS)
    + " FROM s")

SELECT_FEATURES_SQL = """
SELECT attempted_category, bwd_seg_size_avg, bwd_pkt_len_mean, bwd_pkt_len_std, bwd_pkt_len_max,
       subflow_bwd_bytes, pkt_len_std, pkt_len_mean, label FROM flow_records
"""

_FILLED_MEAN = ", ".join(f"coalesce({_finite(c)}, avg({_finite(c)}) OVER ()) AS {c}" for c in FEATURES)

ANOVA_F_SCORES_SQL = (
    f"WITH l AS (SELECT {STRIPPED_LABEL} AS class, {_FILLED_MEAN} FROM flow_records WHERE label IS NOT NULL), "
    + "u AS (" + " UNION ALL ".join(
        f"SELECT '{c}' AS feature, {i + 1} AS ordinal, class, {c} AS x FROM l" for i, c in enumerate(FEATURES))
    + "), g AS (SELECT feature, ordinal, class, count(*) AS nc, avg(x) AS mc FROM u GROUP BY ALL), "
    "t AS (SELECT feature, ordinal, count(*) AS n, avg(x) AS m, min(x) AS lo, max(x) AS hi, "
    "count(DISTINCT class) AS k FROM u GROUP BY ALL), "
    "w AS (SELECT u.feature, sum((x - mc) * (x - mc)) AS ssw FROM u JOIN g USING (feature, ordinal, class) GROUP BY 1), "
    "b AS (SELECT g.feature, sum(nc * (mc - m) * (mc - m)) AS ssb FROM g JOIN t USING (feature) GROUP BY 1), "
    "f AS (SELECT t.feature, t.ordinal, (lo IS NULL OR lo = hi) AS constant, "
    "(ssb / (k - 1)) / (ssw / (n - k)) AS f FROM t JOIN w USING (feature) JOIN b USING (feature)), "
    "s AS (SELECT feature, ordinal, constant, CASE WHEN constant OR f IS NULL OR isnan(f) OR isinf(f) "
    "THEN 0.0 ELSE f END AS f_score FROM f) "
    "SELECT feature, CAST(ordinal AS INTEGER) AS ordinal, f_score, "
    "CAST(row_number() OVER (ORDER BY f_score DESC, constant, ordinal) AS INTEGER) AS rank FROM s")

RANK_FEATURES_SQL = ("SELECT rank, feature, f_score FROM (" + ANOVA_F_SCORES_SQL + ") WHERE rank <= 10")

_ZERO = ", ".join(f"coalesce({_finite(c)}, 0.0) AS {c}" for c in FEATURES)

ROBUST_SCALE_SQL = (
    f"WITH z AS (SELECT flow_id, ts, {_ZERO}, label FROM flow_records), q AS (SELECT "
    + ", ".join(f"quantile_cont({c}, 0.5) AS m_{c}, quantile_cont({c}, 0.75) - quantile_cont({c}, 0.25) AS r_{c}"
                for c in FEATURES)
    + " FROM z) SELECT flow_id, ts, "
    + ", ".join(f"({c} - m_{c}) / CASE WHEN r_{c} = 0 THEN 1 ELSE r_{c} END AS {c}" for c in FEATURES)
    + ", label FROM z, q")

_TRAINING_CLASS = f"coalesce({STRIPPED_LABEL}, 'nan')"

CLASS_WEIGHTS_SQL = f"""
WITH g AS (SELECT {_TRAINING_CLASS} AS class, count(*) AS n FROM flow_records GROUP BY 1)
SELECT class, CAST(n AS BIGINT) AS n_class, (sum(n) OVER ()) / ((count(*) OVER ()) * n) AS weight FROM g
"""

BALANCE_REPORT_SQL = f"""
WITH g AS (SELECT {_TRAINING_CLASS} AS class, count(*) AS n FROM flow_records GROUP BY 1),
r AS (SELECT *, row_number() OVER (ORDER BY n DESC, class) AS rk FROM g),
k AS (SELECT class, n, CASE WHEN rk = 1 THEN coalesce((SELECT n FROM r WHERE rk = 2), n) ELSE n END AS keep FROM r)
SELECT class, CAST(n AS BIGINT) AS before, CAST(keep AS BIGINT) AS after,
       n * 100.0 / sum(n) OVER () AS before_percent, keep * 100.0 / sum(keep) OVER () AS after_percent
FROM k
"""

SPLIT_INFO_SQL = """
WITH n AS (SELECT count(*) AS n FROM flow_records),
t AS (SELECT * FROM (VALUES (0.10, '90% / 5% / 5%'), (0.15, '85% / 8% / 8%'), (0.20, '80% / 10% / 10%'),
        (0.25, '75% / 12% / 12%'), (0.30, '70% / 15% / 15%'), (0.35, '65% / 18% / 18%'),
        (0.40, '60% / 20% / 20%'), (0.45, '55% / 22% / 22%'), (0.50, '50% / 25% / 25%')) v(t, txt)),
h AS (SELECT t, txt, n, CAST(ceil(CAST(t AS DECIMAL(3, 2)) * n) AS BIGINT) AS held FROM t, n)
SELECT CAST(t AS DOUBLE) AS test_size, n - held AS train_size, held - CAST(ceil(held / 2) AS BIGINT) AS validation_size,
       CAST(ceil(held / 2) AS BIGINT) AS test_rows, txt AS split_ratio FROM h
"""

_ALL_COLUMNS = ["flow_id", "src_ip", "src_port", "dst_ip", "dst_port", "protocol", "ts", "sensor"] + FEATURES + ["label"]
_DOUBLE_COLUMNS = {"totlen_fwd_bytes", "totlen_bwd_bytes", "fwd_pkt_len_max", "fwd_pkt_len_mean", "bwd_pkt_len_max",
                   "bwd_pkt_len_mean", "bwd_pkt_len_std", "bwd_seg_size_avg", "subflow_bwd_bytes", "pkt_len_mean",
                   "pkt_len_std", "flow_bytes_per_s", "flow_pkts_per_s", "bwd_avg_bulk_rate"}

DISTINCT_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT {i + 1} AS ordinal, '{c}' AS column_name, CAST(count(DISTINCT {c}) "
    + (f"FILTER (WHERE NOT isnan({c})) " if c in _DOUBLE_COLUMNS else "")
    + "AS BIGINT) AS distinct_count FROM flow_records" for i, c in enumerate(_ALL_COLUMNS))

DATASET_STATS_SQL = """
SELECT CAST(count(*) AS BIGINT) AS total_rows, 31 AS total_columns, 25 AS numeric_columns, 4 + 1 AS categorical_columns
FROM flow_records
"""

_CANDIDATES = [c for c in _ALL_COLUMNS if c not in ("ts", "label")]
_TEXT = {"flow_id", "src_ip", "dst_ip", "sensor"}


def _strip_sql(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


FEATURE_CATALOG_SQL = " UNION ALL ".join(
    (f"SELECT * FROM (SELECT {i + 1} AS ordinal, '{c}' AS name, 'categorical' AS kind, v AS value, "
     f"CAST(dense_rank() OVER (ORDER BY v) - 1 AS INTEGER) AS value_index FROM "
     f"(SELECT DISTINCT {_strip_sql(c)} AS v FROM flow_records WHERE {c} IS NOT NULL))")
    if c in _TEXT else
    f"SELECT {i + 1} AS ordinal, '{c}' AS name, 'numeric' AS kind, NULL AS value, NULL AS value_index"
    for i, c in enumerate(_CANDIDATES))

PREPARE_TRAINING_TABLE_SQL = (
    f"WITH t AS (SELECT flow_id, ts, {_ZERO}, {_TRAINING_CLASS} AS target_class FROM flow_records), "
    "d AS (SELECT target_class, CAST(row_number() OVER (ORDER BY target_class) - 1 AS INTEGER) AS label_index "
    "FROM (SELECT DISTINCT target_class FROM t)) "
    "SELECT t.*, d.label_index FROM t JOIN d USING (target_class)")
