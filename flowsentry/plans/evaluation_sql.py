"""DuckDB statements that state what the model-run reports return."""

CONFUSION_MATRIX_SQL = """
WITH s AS (SELECT * FROM model_scores WHERE actual IS NOT NULL),
m AS (SELECT run_id, min(model) AS model FROM model_scores GROUP BY run_id),
l AS (SELECT DISTINCT run_id, split, actual AS label FROM s
      UNION SELECT DISTINCT run_id, split, predicted FROM s),
c AS (SELECT run_id, split, actual, predicted, count(*) AS n FROM s GROUP BY ALL)
SELECT a.run_id, a.split, m.model, a.label AS actual, p.label AS predicted,
       CAST(coalesce(c.n, 0) AS BIGINT) AS n
FROM l a JOIN l p ON a.run_id = p.run_id AND a.split = p.split
JOIN m ON m.run_id = a.run_id
LEFT JOIN c ON c.run_id = a.run_id AND c.split = a.split AND c.actual = a.label AND c.predicted = p.label
"""

CONFUSION_ROW_PERCENT_SQL = f"""
WITH cm AS ({CONFUSION_MATRIX_SQL}),
r AS (SELECT *, sum(n) OVER (PARTITION BY run_id, split, actual) AS s FROM cm)
SELECT run_id, split, actual, predicted, n,
       CASE WHEN s > 0 THEN floor((n * 2000 + s) / (2 * s)) / 10.0 ELSE 0.0 END AS row_percent
FROM r
"""

_AUC_OF = """
  SELECT {keys}, sum(CASE WHEN pos THEN 1 ELSE 0 END) AS n_pos,
         sum(CASE WHEN pos THEN 0 ELSE 1 END) AS n_neg,
         sum(CASE WHEN pos THEN ar END) AS rs
  FROM (SELECT *, rank() OVER (PARTITION BY {keys} ORDER BY s)
                  + (count(*) OVER (PARTITION BY {keys}, s) - 1) / 2.0 AS ar FROM {src})
  GROUP BY {keys}"""

BINARY_AUC_SQL = """
WITH r AS (SELECT run_id, split, actual = classes[2] AS pos, probabilities[2] AS s FROM model_scores
           WHERE len(classes) = 2 AND probabilities IS NOT NULL AND actual IS NOT NULL),
a AS (""" + _AUC_OF.replace("{keys}", "run_id, split").replace("{src}", "r") + """)
SELECT run_id, split, CAST(n_pos AS BIGINT) AS n_pos, CAST(n_neg AS BIGINT) AS n_neg,
       CASE WHEN n_pos > 0 AND n_neg > 0 THEN (rs - n_pos * (n_pos + 1) / 2.0) / (n_pos * n_neg) END AS auc
FROM a
"""

EVALUATE_MODEL_RUNS_SQL = """
WITH s AS (SELECT * FROM model_scores WHERE actual IS NOT NULL),
m AS (SELECT run_id, min(model) AS model FROM model_scores GROUP BY run_id),
lab AS (SELECT DISTINCT run_id, split, actual AS label FROM s UNION SELECT DISTINCT run_id, split, predicted FROM s),
per AS (
  SELECT l.run_id, l.split, l.label,
         (SELECT count(*) FROM s WHERE s.run_id = l.run_id AND s.split = l.split AND s.actual = l.label) AS support,
         (SELECT count(*) FROM s WHERE s.run_id = l.run_id AND s.split = l.split AND s.predicted = l.label) AS npred,
         (SELECT count(*) FROM s WHERE s.run_id = l.run_id AND s.split = l.split AND s.actual = l.label
            AND s.predicted = l.label) AS tp
  FROM lab l),
q AS (SELECT run_id, split, sum(support) AS rows, sum(tp) / sum(support) AS accuracy,
             sum(CASE WHEN support + npred > 0 THEN 2.0 * tp / (support + npred) ELSE 0 END * support)
               / sum(support) AS weighted_f1
      FROM per GROUP BY ALL),
e AS (SELECT run_id, split, actual, classes, len(classes) AS k, unnest(classes) AS c,
             unnest(probabilities) AS p, generate_subscripts(classes, 1) AS i
      FROM s WHERE probabilities IS NOT NULL),
b AS (SELECT run_id, split, actual = c AS pos, p AS s FROM e WHERE k = 2 AND i = 2),
ba AS (""" + _AUC_OF.replace("{keys}", "run_id, split").replace("{src}", "b") + """),
mc AS (SELECT run_id, split, c, actual = c AS pos, p AS s FROM e WHERE k > 2),
ma AS (""" + _AUC_OF.replace("{keys}", "run_id, split, c").replace("{src}", "mc") + """),
mw AS (SELECT run_id, split,
              CASE WHEN min(CASE WHEN n_pos > 0 AND n_neg > 0 THEN 1 ELSE 0 END) = 1 THEN
                sum(n_pos * (rs - n_pos * (n_pos + 1) / 2.0) / (n_pos * n_neg)) / sum(n_pos) END AS auc
       FROM ma GROUP BY ALL),
auc AS (SELECT run_id, split, CASE WHEN n_pos > 0 AND n_neg > 0 THEN
              (rs - n_pos * (n_pos + 1) / 2.0) / (n_pos * n_neg) END AS auc FROM ba
        UNION ALL SELECT * FROM mw),
hp AS (SELECT run_id, split, bool_and(probabilities IS NOT NULL) AS has_prob FROM s GROUP BY ALL)
SELECT q.run_id, q.split, m.model, CAST(q.rows AS BIGINT) AS rows, q.accuracy, q.weighted_f1,
       CASE WHEN hp.has_prob THEN auc.auc END AS auc
FROM q JOIN m USING (run_id) LEFT JOIN hp USING (run_id, split) LEFT JOIN auc USING (run_id, split)
"""

FLOW_VERDICTS_SQL = """
SELECT score_id,
       CASE WHEN predicted = 'BENIGN' THEN 'BENIGN' ELSE 'ATTACK DETECTED - ' || predicted END AS status,
       coalesce(predicted <> 'BENIGN', true) AS is_attack,
       printf('%.2f%%', confidence * 100) AS confidence_text
FROM model_scores
"""

TOP_PROBABILITIES_SQL = """
WITH e AS (SELECT score_id, unnest(classes) AS c, unnest(probabilities) AS p,
                  generate_subscripts(classes, 1) AS i
           FROM model_scores WHERE probabilities IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY score_id ORDER BY p DESC, i) AS rank FROM e)
SELECT score_id, CAST(rank AS INTEGER) AS rank, c AS class, p AS probability, left(c, 25) AS label25,
       lpad(printf('%.2f%%', p * 100), CAST(greatest(6, length(printf('%.2f%%', p * 100))) AS INTEGER), ' ') AS percent_text,
       repeat('█', CAST(floor(p * 20) AS INTEGER)) AS bar
FROM r WHERE rank <= 5
"""

METRICS_TABLE_SQL = f"""
WITH e AS ({EVALUATE_MODEL_RUNS_SQL})
SELECT run_id, split, model,
       coalesce(printf('%.2f%%', accuracy * 100), 'N/A') AS accuracy_text,
       coalesce(printf('%.2f%%', weighted_f1 * 100), 'N/A') AS f1_text,
       coalesce(printf('%.2f%%', auc * 100), 'N/A') AS auc_text
FROM e
"""

VALIDATE_MODEL_CONFIGS_SQL = """
WITH cols AS (SELECT list(column_name) AS names FROM (DESCRIBE flow_records)),
c AS (SELECT m.*, list_filter(features, lambda f: NOT list_contains(cols.names, f)) AS missing FROM model_config m, cols)
SELECT version, coalesce(best_model, 'random_forest') AS best_model, CAST(len(features) AS INTEGER) AS n_features,
       CAST(len(classes) AS INTEGER) AS n_classes, missing AS missing_features,
       list_sort(list_distinct(classes)) = classes AS classes_sorted,
       CASE WHEN len(missing) > 0 THEN 'missing_features' WHEN len(features) = 0 THEN 'empty_features' ELSE 'ok' END AS status
FROM c
"""
