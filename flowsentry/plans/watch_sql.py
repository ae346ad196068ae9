"""DuckDB statements of what the watching queries return."""

from .profiling_sql import STRIPPED_LABEL

PORT_CHANGES_SQL = """
WITH seen AS (
    SELECT *, coalesce(state = 'open', false) AS is_open FROM port_observations WHERE observed_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY target, protocol, port, observed_at ORDER BY obs_id) = 1),
ordered AS (
    SELECT *, lag(is_open) OVER w AS was_open, lag(observed_at) OVER w AS previous_at FROM seen
    WINDOW w AS (PARTITION BY target, protocol, port ORDER BY observed_at))
SELECT target, protocol, port, observed_at AS changed_at, previous_at,
       CASE WHEN is_open THEN 'opened' ELSE 'closed' END AS change, scan_id
FROM ordered WHERE is_open <> was_open"""

PUBLISH_MODEL_CONFIGS_SQL = """
WITH saved AS (
    SELECT * FROM model_bundles
    QUALIFY row_number() OVER (PARTITION BY name ORDER BY saved_at DESC, bundle_id DESC) = 1)
SELECT version, model AS best_model, name AS bundle_name, features, classes, validation_accuracy, test_accuracy
FROM saved
WHERE version IS NOT NULL AND features IS NOT NULL AND classes IS NOT NULL AND model_file IS NOT NULL
  AND validation_accuracy IS NOT NULL AND NOT isnan(validation_accuracy)
QUALIFY row_number() OVER (PARTITION BY version ORDER BY validation_accuracy DESC, name) = 1"""

# Over the rows of the scan report, given as table ``report``.
ATTACKED_SERVICES_SQL = f"""
WITH services AS (
    SELECT target, protocol, port, list_sort(list_distinct(flatten(list(cves)))) AS cves
    FROM report GROUP BY target, protocol, port),
attacks AS (
    SELECT *, {STRIPPED_LABEL} AS class FROM flow_records)
SELECT s.target, s.protocol, s.port, count(*) AS attack_flows, list_sort(list(DISTINCT a.class)) AS attack_classes,
       max(a.ts) AS last_attack, any_value(s.cves) AS cves
FROM services s JOIN attacks a ON a.dst_ip = s.target AND a.dst_port = s.port
    AND a.protocol = CASE s.protocol WHEN 'tcp' THEN 6 WHEN 'udp' THEN 17 END
WHERE a.class <> 'BENIGN' GROUP BY s.target, s.protocol, s.port"""
