import ipaddress
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from flowsentry.operators import recon
from flowsentry.plans import recon as q
from flowsentry.plans import recon_sql as s

from .compare import assert_same

TABLES = ["scan_requests", "host_lookups", "ping_replies", "port_observations", "cve_feed", "ip_reputation"]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def dirs(request, data_root, duck_factory):
    d = f"{data_root}/{request.param}"
    return d, duck_factory(d, TABLES)


@pytest.mark.parametrize("name, sql", [
    ("open_ports", s.OPEN_PORTS_SQL),
    ("host_liveness", s.HOST_LIVENESS_SQL),
    ("os_from_ttl", s.OS_FROM_TTL_SQL),
    ("probe_family", s.PROBE_FAMILY_SQL),
    ("extract_cves", s.EXTRACT_CVES_SQL),
    ("effective_banner", s.EFFECTIVE_BANNER_SQL),
    ("version_from_banner", s.VERSION_FROM_BANNER_SQL),
    ("is_version_banner", s.IS_VERSION_BANNER_SQL),
    ("cve_lookup", s.CVE_LOOKUP_SQL),
])
def test_matches_sql(spark, dirs, name, sql):
    d, con = dirs
    assert_same(getattr(q, name)(spark, d), con, sql)


# ---- brute force with the standard library's address parser --------------------------------

def _py_strip(x):
    return x.strip() if x is not None else None


def _valid_ip(x):
    try:
        ipaddress.ip_address(x)
        return True
    except ValueError:
        return False


def _py_resolve(con):
    lookups = {}
    for name, addr, at in con.execute("SELECT host_name, address, observed_at FROM host_lookups "
                                      "WHERE address IS NOT NULL").fetchall():
        k = name.lower()
        cur = lookups.get(k)
        if cur is None or at > cur[1] or (at == cur[1] and addr < cur[0]):
            lookups[k] = (addr, at)
    out = {}
    for sid, spec in con.execute("SELECT scan_id, target_spec FROM scan_requests").fetchall():
        spec = _py_strip(spec)
        if "/" in spec:
            out[sid] = (spec, "network", spec)
        elif _valid_ip(spec):
            out[sid] = (spec, "address", spec)
        elif spec.lower() in lookups:
            out[sid] = (spec, "name", lookups[spec.lower()][0])
        else:
            out[sid] = (spec, "unresolved", None)
    return out


def _py_hosts(spec):
    try:
        addr, plen = spec.split("/")
        if not plen.isdigit():
            return None
        netw = ipaddress.IPv4Network(f"{ipaddress.IPv4Address(addr)}/{int(plen)}", strict=False)
    except ValueError:
        return None
    if netw.prefixlen >= 31:
        return [str(a) for a in netw]
    return [str(a) for a in netw.hosts()]


def test_resolve_and_expand_brute_force(spark, dirs):
    d, con = dirs
    want = _py_resolve(con)
    got = {r.scan_id: (r.spec, r.kind, r.address) for r in q.resolve_targets(spark, d).collect()}
    assert got == want
    hosts = sorted((r.scan_id, r.host) for r in q.expand_cidr(spark, d).collect())
    brute = sorted((sid, h) for sid, (spec, kind, _) in want.items() if kind == "network"
                   for h in (_py_hosts(spec) or []))
    assert hosts == brute


def _py_plan(con):
    res = _py_resolve(con)
    plan = set()
    for sid, start, end, protos in con.execute(
            "SELECT scan_id, port_start, port_end, protocols FROM scan_requests").fetchall():
        spec, kind, addr = res[sid]
        targets = (_py_hosts(spec) or []) if kind == "network" else ([addr] if addr else [])
        p = protos.strip().lower()
        plist = {"tcp": ["tcp"], "udp": ["udp"], "both": ["tcp", "udp"]}.get(p, [])
        for t in targets:
            for pr in plist:
                for port in range(start, end + 1):
                    plan.add((sid, t, pr, port))
    return plan


def test_scan_plan_and_report_brute_force(spark, dirs):
    d, con = dirs
    plan = _py_plan(con)
    got = [tuple(r) for r in q.scan_plan(spark, d).collect()]
    assert len(got) == len(set(got)) and set(got) == plan
    best = {}
    for oid, sid, t, pr, port, state, at in con.execute(
            "SELECT obs_id, scan_id, target, protocol, port, state, observed_at FROM port_observations").fetchall():
        k = (sid, t, pr, port)
        if k not in plan:
            continue
        cur = best.get(k)
        if cur is None or at > cur[1] or (at == cur[1] and oid < cur[0]):
            best[k] = (oid, at, state)
    want = {k: v[0] for k, v in best.items() if v[2] == "open"}
    banners = {r.obs_id: r for r in q.version_from_banner(spark, d).collect()}
    rows = q.recon_report(spark, d).collect()
    assert {(r.scan_id, r.target, r.protocol, r.port) for r in rows} == set(want)
    for r in rows:
        b = banners[want[(r.scan_id, r.target, r.protocol, r.port)]]
        assert (r.banner, r.version) == (b.banner, b.version)
        if r.banner == "":
            assert list(r.cves) == []
        if r.protocol == "udp":
            assert r.service == "udp"


SPECIAL_V4 = [ipaddress.ip_network(n) for n in [
    "0.0.0.0/8", "10.0.0.0/8", "100.64.0.0/10", "127.0.0.0/8", "169.254.0.0/16", "172.16.0.0/12",
    "192.0.0.0/24", "192.0.2.0/24", "192.168.0.0/16", "198.18.0.0/15", "198.51.100.0/24",
    "203.0.113.0/24", "240.0.0.0/4"]]


def _py_public(x):
    try:
        a = ipaddress.ip_address(x)
    except ValueError:
        return False
    if a.version == 4:
        return not any(a in n for n in SPECIAL_V4)
    return a.is_global


def test_is_public_ip(spark, dirs):
    d, _ = dirs
    rows = q.is_public_ip(spark, d).collect()
    assert rows
    for r in rows:
        assert r.is_public == _py_public(r.address), r.address


def test_is_public_ip_odd_values(spark):
    from flowsentry.functions import net
    # made-up addresses covering each rule
    vals = ["8.8.8.8", "10.1.2.3", "100.64.0.1", "224.0.0.1", "255.255.255.255", "192.0.2.5", "01.2.3.4",
            "1.2.3", "2001:db8::1", "::1", "2606:4700::1111", "fe80::1", "not an ip", "", None, "1.2.3.4 "]
    df = spark.createDataFrame([(v,) for v in vals], "a string")
    got = {r.a: r.p for r in df.select("a", net.is_public("a").alias("p")).collect()}
    for v in vals:
        if v is None:
            continue
        assert got[v] == _py_public(v), v


def test_reputation_and_exports(spark, dirs):
    d, con = dirs
    rep = q.reputation_enrich(spark, d).collect()
    for r in rep:
        assert _py_public(r.target)
        assert all(getattr(r, c) is not None for c in r.__fields__)
    text = q.export_scan_text(spark, d)
    report = q.recon_report(spark, d).count()
    assert text.count() == 7 * report
    csv = q.export_scan_csv(spark, d)
    assert csv.columns[:6] == ["Port", "Service", "Banner", "Version", "MITRE_CVEs", "Deepseek_Info"]
    summary = {r.scan_id: r for r in q.scan_summary(spark, d).collect()}
    assert len(summary) == con.execute("SELECT count(*) FROM scan_requests").fetchone()[0]
    assert sum(r.open_ports for r in summary.values()) == report


def test_csv_round_trip(spark, tmp_path):
    # made-up report row whose banner holds the delimiter, quotes and line breaks
    df = spark.createDataFrame([(1, "x", 'say "hi", then\r\nbye', "v", "CVE-1, CVE-2", "", 5, "10.0.0.1", "tcp")],
                               "Port int, Service string, Banner string, Version string, MITRE_CVEs string, "
                               "Deepseek_Info string, scan_id long, target string, protocol string")
    out = str(tmp_path / "csv")
    q.write_csv(df, out)
    import csv
    import glob
    [part] = glob.glob(f"{out}/part-*.csv")
    with open(part, newline="", encoding="utf-8") as fh:
        rows = list(csv.reader(fh))
    assert rows[0] == df.columns
    assert rows[1] == [str(v) for v in df.collect()[0]]


def test_large_network_is_listed_in_blocks(spark):
    # made-up requests: a network of 2^20 addresses, the whole address space, and an invalid one
    resolved = spark.createDataFrame([(1, "10.16.3.4/12", "network", ""), (2, "1.2.3.4/0", "network", ""),
                                      (3, "1.2.3.4/33", "network", "")],
                                     "scan_id long, spec string, kind string, address string")
    hosts, bad = recon.expand_networks(resolved.filter("scan_id <> 2"))
    ends = hosts.agg(F.countDistinct("host"), F.count("host")).collect()[0]
    assert tuple(ends) == (2 ** 20 - 2, 2 ** 20 - 2)
    assert [r.scan_id for r in bad.collect()] == [3]
    ranges = {r.scan_id: (r.first, r.last) for r in recon.network_ranges(resolved)[0].collect()}
    assert ranges[2] == (1, 2 ** 32 - 2)


def test_cve_lookup_finds_words_inside_words(spark):
    # made-up banners and summaries, with words shorter than a piece, other letter case and no match at all
    versions = ["ab 1.2", "x", "OpenSSH 8.1", "nothing 9.9.9", "é 2", ""]
    feed = [("CVE-2020-0001", "Grab 11.25 fails"), ("CVE-2020-0002", "openssh before 8.1p1, see CVE-2019-12345"),
            ("CVE-2020-0003", "xÉ2"), ("CVE-2020-0004", ""), ("CVE-2020-0005", "OPENSSH 8.10")]
    got = recon.cve_lookup(spark.createDataFrame([(v,) for v in versions * 2], "version string"),
                           spark.createDataFrame(feed, "cve_id string, summary string"))
    want = {v: sorted({i for c, t in feed if all(w in t.lower() for w in v.lower().split(" "))
                       for i in re.findall(recon.CVE_PATTERN, f"{c} {t}")}) for v in versions if v}
    assert {r.version: list(r.cves) for r in got.collect()} == want


def test_recon_job_writes_its_outputs(spark, dirs, tmp_path):
    d, con = dirs
    report = q.recon_report(spark, d, str(tmp_path))
    [run] = tmp_path.iterdir()
    kinds = _py_resolve(con)
    errors = {r.scan_id for r in spark.read.parquet(f"{run}/target_errors").collect()}
    assert errors == {sid for sid, (spec, kind, _) in kinds.items()
                      if kind == "unresolved" or kind == "network" and _py_hosts(spec) is None}
    assert spark.read.json(f"{run}/export_json").count() == report.count()
    assert spark.read.text(f"{run}/export_text").filter("value LIKE 'Port: %'").count() == report.count()
    planned = Counter(sid for sid, _ in {k[:2] for k in _py_plan(con)})
    for r in spark.read.parquet(f"{run}/summary").collect():
        assert r.targets_scanned == planned[r.scan_id]
    assert all(_py_public(r.target) for r in spark.read.parquet(f"{run}/reputation").collect())
