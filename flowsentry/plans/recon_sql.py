"""DuckDB statements that state what the simpler recon queries return."""

from ..functions.ports import PROBE_FAMILIES
from ..operators.recon import TTL_OS

OPEN_PORTS_SQL = "SELECT * FROM port_observations WHERE state = 'open'"

HOST_LIVENESS_SQL = """
SELECT scan_id, host, CAST(count(*) AS BIGINT) AS replies,
       coalesce(bool_or(regexp_matches(reply_text, '(?i)ttl=[0-9]')), false) AS live
FROM ping_replies GROUP BY ALL
"""

_TTL = "CAST(nullif(regexp_extract(reply_text, '(?i)TTL=([0-9]+)', 1), '') AS INTEGER)"
OS_FROM_TTL_SQL = (
    f"SELECT reply_id, host, {_TTL} AS ttl, CASE WHEN reply_text IS NULL THEN NULL "
    f"WHEN {_TTL} IS NULL THEN 'Cannot detect OS (TTL not found)' "
    + " ".join(f"WHEN {_TTL} = {k} THEN '{v}'" for k, v in TTL_OS.items())
    + " ELSE 'Unknown OS or device' END AS os FROM ping_replies")

PROBE_FAMILY_SQL = (
    "SELECT DISTINCT port, CASE "
    + " ".join(f"WHEN port = {p} THEN '{f}'" for p, f in PROBE_FAMILIES.items())
    + " ELSE 'default' END AS family FROM port_observations WHERE protocol = 'tcp'")

EXTRACT_CVES_SQL = r"""
SELECT cve_id, list_sort(list_distinct(regexp_extract_all(summary, 'CVE-\d{4}-\d{4,7}'))) AS mentioned
FROM cve_feed
"""

_WS = r"[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"


def _strip(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


_R = "coalesce(banner, '')"
_LINES = rf"string_split_regex({_R}, '\r\n|[\n\r\x{{b}}\x{{c}}\x{{1c}}\x{{1d}}\x{{1e}}\x{{85}}\x{{2028}}\x{{2029}}]')"
_SERVER = f"list_filter({_LINES}, lambda l: starts_with(lower(l), 'server:'))[1]"

EFFECTIVE_BANNER_SQL = f"""
SELECT obs_id, port, protocol, {_strip(f'''CASE WHEN protocol <> 'tcp' THEN {_R}
  WHEN port IN (80, 443, 8080, 8443) THEN coalesce(regexp_extract({_SERVER}, '^[^:]*:(.*)$', 1), {_R})
  WHEN port = 53 THEN 'DNS Server detected on port 53'
  WHEN port IN (389, 636) THEN 'LDAP Server detected on port ' || port
  WHEN port = 5432 THEN 'PostgreSQL Server detected on port 5432'
  WHEN port = 27017 THEN 'MongoDB Server detected on port 27017'
  WHEN port = 1433 THEN 'MSSQL Server detected on port 1433'
  WHEN port = 3389 THEN 'RDP Server detected on port 3389'
  WHEN port = 9200 THEN 'Elasticsearch REST API detected on port 9200'
  WHEN port = 9300 THEN 'Elasticsearch Transport Protocol detected on port 9300'
  WHEN port IN (123, 161) THEN (CASE port WHEN 123 THEN 'NTP' ELSE 'SNMP' END) || ' Server detected on port ' || port
       || CASE WHEN {_R} = '' THEN ' (no response)' ELSE '' END
  WHEN port = 6379 AND {_R} = '' THEN 'Redis Server detected on port 6379'
  WHEN port = 11211 AND {_R} = '' THEN 'Memcached Server detected on port 11211'
  ELSE {_R} END''')} AS banner
FROM port_observations WHERE state = 'open'
"""

VERSION_FROM_BANNER_SQL = f"""
WITH b AS ({EFFECTIVE_BANNER_SQL}),
c AS (SELECT obs_id, banner, CASE WHEN contains(lower(banner), 'protocol mismatch')
        THEN {_strip("split_part(banner, 'protocol mismatch', 1)")} ELSE banner END AS v FROM b)
SELECT obs_id, banner, {_strip(f"regexp_replace(v, '{_WS}+', ' ', 'g')")} AS version FROM c
"""

IS_VERSION_BANNER_SQL = f"""
WITH b AS ({EFFECTIVE_BANNER_SQL})
SELECT obs_id, banner, (length(banner) > 0 AND regexp_matches(banner, '^[\\p{{L}}\\p{{N}}]')
       AND regexp_matches(banner, '\\p{{Nd}}+\\.\\p{{Nd}}+')) AS is_version FROM b
"""

CVE_LOOKUP_SQL = rf"""
WITH v AS (SELECT DISTINCT version FROM ({VERSION_FROM_BANNER_SQL}) WHERE version <> ''),
m AS (SELECT v.version, f.cve_id, f.summary FROM v JOIN cve_feed f
      ON list_bool_and(list_transform(string_split(lower(v.version), ' '), lambda w: contains(lower(f.summary), w))))
SELECT v.version, list_sort(list_distinct(coalesce(flatten(list(regexp_extract_all(m.cve_id || ' ' || m.summary,
       'CVE-\d{{4}}-\d{{4,7}}')) FILTER (WHERE m.cve_id IS NOT NULL)), []))) AS cves
FROM v LEFT JOIN m USING (version) GROUP BY v.version
"""
