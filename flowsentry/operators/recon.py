"""Recon operators over collected scan observations.

Targets are resolved and expanded per scan; the port plan is checked by range
(port between start and end) instead of being exploded before the join with
observations; the latest observation of each planned key wins through one
partial aggregation; banner, version and CVE lookups work on distinct values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import net
from ..functions.ports import (DETECTED_TEXT, EMPTY_REPLY_TEXT, HTTP_PORTS, PROBE_FAMILIES, QUIET_TEXT,
                               TCP_SERVICE_NAMES)
from ..functions.text import collapse_ws, strip_ws
from .joins import join_lookup

# Line breaks recognised when a reply is split into lines.
LINE_BREAKS = r"\r\n|[\n\r\x{b}\x{c}\x{1c}\x{1d}\x{1e}\x{85}\x{2028}\x{2029}]"
CVE_PATTERN = r"CVE-\d{4}-\d{4,7}"
# Addresses of a network that one task lists at a time.
ADDRESS_BLOCK = 65_536
# Operating-system guess by the TTL in a ping reply.
TTL_OS = {
    128: "Windows", 64: "Linux/FreeBSD/OSX/Juniper/HP-UX", 255: "Cisco device", 254: "Solaris/AIX",
    252: "Windows Server 2003/XP", 240: "Novell", 200: "HP-UX", 190: "MacOS", 127: "MacOS",
    100: "IBM OS/2", 60: "AIX", 50: "Windows 95/98/ME", 48: "BSDI", 30: "SunOS",
}
UNKNOWN_OS = "Unknown OS or device"
NO_TTL = "Cannot detect OS (TTL not found)"


def _lit_map(d: dict) -> Column:
    items = []
    for k, v in d.items():
        items += [F.lit(k), F.lit(v)]
    return F.create_map(*items)


# ---- targets --------------------------------------------------------------------------------

def resolve(requests: DataFrame, lookups: DataFrame) -> DataFrame:
    """(scan_id, spec, kind, address): network, address, name (resolved) or unresolved."""
    spec = strip_ws("target_spec")
    base = requests.select("scan_id", spec.alias("spec"))
    kind0 = (F.when(F.col("spec").contains("/"), "network")
             .when(net.is_ip("spec"), "address").otherwise("name"))
    base = base.withColumn("_kind", kind0)
    current = (lookups.filter(F.col("address").isNotNull())
               .groupBy(F.lower("host_name").alias("_host"))
               .agg(F.min(F.struct((-F.unix_micros(F.col("observed_at").cast("timestamp"))).alias("t"),
                                   F.col("address").alias("a"))).alias("_best"))
               .select("_host", F.col("_best.a").alias("_resolved")))
    names = base.withColumn("_host", F.when(F.col("_kind") == "name", F.lower("spec")))
    joined = names.join(current, "_host", "left")
    kind = F.when(F.col("_kind") != "name", F.col("_kind")).when(
        F.col("_resolved").isNotNull(), "name").otherwise("unresolved")
    address = F.when(F.col("_kind") != "name", F.col("spec")).otherwise(F.col("_resolved"))
    return joined.select("scan_id", "spec", kind.alias("kind"), address.alias("address"))


def network_ranges(resolved: DataFrame) -> tuple[DataFrame, DataFrame]:
    """((scan_id, first, last) host numbers of every network spec, (scan_id, spec, reason) of invalid ones)."""
    nets = resolved.filter(F.col("kind") == "network")
    parts = F.split("spec", "/")
    addr = net.ipv4_to_long(parts[0])
    plen_txt = parts[1]
    plen = F.when((F.size(parts) == 2) & plen_txt.rlike(r"^[0-9]{1,9}$"), plen_txt.cast("int"))
    valid = addr.isNotNull() & plen.isNotNull() & (plen <= 32)
    tagged = nets.select("scan_id", "spec", F.when(valid, addr).alias("_a"), F.when(valid, plen).alias("_p"))
    size = F.pow(F.lit(2.0), 32 - F.col("_p")).cast("long")
    netw = F.col("_a") - F.pmod(F.col("_a"), size)
    edge = F.when(F.col("_p") >= 31, 0).otherwise(1)
    good = tagged.filter(F.col("_a").isNotNull()).select(
        "scan_id", (netw + edge).alias("first"), (netw + size - 1 - edge).alias("last"))
    bad = tagged.filter(F.col("_a").isNull()).select(
        "scan_id", "spec", F.lit("not a valid IPv4 network").alias("reason"))
    return good, bad


def expand_networks(resolved: DataFrame) -> tuple[DataFrame, DataFrame]:
    """((scan_id, host) of every network spec, (scan_id, spec, reason) of invalid ones).

    A network is cut into blocks of addresses that are spread over the tasks,
    so that a /0 neither fills one array nor one task.
    """
    ranges, bad = network_ranges(resolved)
    tasks = int(resolved.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = ranges.select("scan_id", "last", F.explode(F.sequence("first", "last", F.lit(ADDRESS_BLOCK))).alias("_b"))
    hosts = blocks.repartition(tasks, "scan_id", "_b").select("scan_id", F.explode(F.sequence(
        F.col("_b"), F.least(F.col("last"), F.col("_b") + (ADDRESS_BLOCK - 1)))).alias("_n"))
    return hosts.select("scan_id", net.long_to_ipv4("_n").alias("host")), bad


def target_errors(resolved: DataFrame) -> DataFrame:
    """(scan_id, spec, reason) of targets that name no host: invalid networks and unresolved names."""
    unresolved = resolved.filter(F.col("kind") == "unresolved").select(
        "scan_id", "spec", F.lit("host name did not resolve").alias("reason"))
    return network_ranges(resolved)[1].unionByName(unresolved)


def single_targets(resolved: DataFrame) -> DataFrame:
    return resolved.filter(F.col("kind").isin("address", "name")).select("scan_id", F.col("address").alias("target"))


def scan_targets(requests: DataFrame, lookups: DataFrame) -> DataFrame:
    """(scan_id, target) of every address that a scan asks for."""
    resolved = resolve(requests, lookups)
    return single_targets(resolved).unionByName(expand_networks(resolved)[0].withColumnRenamed("host", "target"))


def protocol_list(protocols: Column) -> Column:
    p = F.lower(strip_ws(protocols))
    return (F.when(p == "tcp", F.array(F.lit("tcp"))).when(p == "udp", F.array(F.lit("udp")))
            .when(p == "both", F.array(F.lit("tcp"), F.lit("udp"))).otherwise(F.array().cast("array<string>")))


def port_ranges(requests: DataFrame) -> DataFrame:
    """(scan_id, port_start, port_end, protocol) of every scan that asks for ports."""
    return requests.select("scan_id", "port_start", "port_end",
                           F.explode(protocol_list(F.col("protocols"))).alias("protocol")).filter(
        F.col("port_start") <= F.col("port_end"))


def plan_ranges(requests: DataFrame, lookups: DataFrame) -> DataFrame:
    """(scan_id, target, protocol, port_start, port_end): the plan as port ranges."""
    return scan_targets(requests, lookups).join(port_ranges(requests), "scan_id")


def scan_plan(requests: DataFrame, lookups: DataFrame) -> DataFrame:
    """(scan_id, target, protocol, port) for every planned probe."""
    ranges = plan_ranges(requests, lookups)
    return ranges.select("scan_id", "target", "protocol",
                         F.explode(F.sequence("port_start", "port_end")).alias("port"))


def target_counts(requests: DataFrame, lookups: DataFrame) -> DataFrame:
    """(scan_id, targets_scanned): planned targets of each scan, networks counted by arithmetic."""
    resolved = resolve(requests, lookups)
    sizes = network_ranges(resolved)[0].select("scan_id", (F.col("last") - F.col("first") + 1).alias("n")).unionByName(
        single_targets(resolved).select("scan_id", F.lit(1).cast("long").alias("n")))
    planned = port_ranges(requests).select("scan_id").distinct()
    return sizes.join(planned, "scan_id", "left_semi").groupBy("scan_id").agg(F.sum("n").alias("targets_scanned"))


def planned_only(obs: DataFrame, requests: DataFrame, lookups: DataFrame) -> DataFrame:
    """Observations (scan_id, target, protocol, port, ...) that their scan asked for.

    Networks and ports stay ranges: nothing is expanded to match them.
    """
    resolved = resolve(requests, lookups)
    wanted = network_ranges(resolved)[0].select("scan_id", F.lit(None).cast("string").alias("_address"), "first", "last")
    wanted = wanted.unionByName(single_targets(resolved).select(
        "scan_id", F.col("target").alias("_address"), F.lit(None).cast("long").alias("first"),
        F.lit(None).cast("long").alias("last")))
    plan = wanted.join(port_ranges(requests).withColumnRenamed("protocol", "_protocol"), "scan_id").withColumnRenamed(
        "scan_id", "_scan")
    numbered = obs.withColumn("_number", net.ipv4_to_long("target"))
    return numbered.join(
        plan, (F.col("scan_id") == F.col("_scan")) & (F.col("protocol") == F.col("_protocol"))
        & F.col("port").between(F.col("port_start"), F.col("port_end"))
        & ((F.col("target") == F.col("_address")) | F.col("_number").between(F.col("first"), F.col("last"))),
        "left_semi").drop("_number")


# ---- observations ---------------------------------------------------------------------------

def latest_per_key(obs: DataFrame, keys: list[str]) -> DataFrame:
    """The observation with the latest observed_at per key (ties: smallest obs_id)."""
    best = F.max(F.struct(F.col("observed_at").alias("t"), (-F.col("obs_id")).alias("negid"),
                          F.col("obs_id").alias("obs_id"), F.col("state").alias("state"),
                          F.col("banner").alias("banner")))
    return obs.groupBy(*keys).agg(best.alias("w")).select(
        *keys, F.col("w.obs_id").alias("obs_id"), F.col("w.t").alias("observed_at"),
        F.col("w.state").alias("state"), F.col("w.banner").alias("banner"))


def effective_banner(banner: Column, port: Column, protocol: Column) -> Column:
    """The banner the scanner reports for an open port, from the stored reply."""
    r = F.coalesce(banner, F.lit(""))
    lines = F.split(r, LINE_BREAKS)
    server = F.filter(lines, lambda ln: F.lower(ln).startswith("server:"))
    # text after the first ':' of the first Server line
    header = F.when(F.size(server) > 0, F.regexp_extract(F.element_at(server, 1), r"^[^:]*:(.*)$", 1))
    empty = r == ""
    quiet_ports = list(QUIET_TEXT)
    quiet = F.element_at(_lit_map({p: t for p, (t, _) in QUIET_TEXT.items()}), port)
    quiet_empty = F.element_at(_lit_map({p: t for p, (_, t) in QUIET_TEXT.items()}), port)
    tcp = (F.when(port.isin(*HTTP_PORTS), F.coalesce(header, r))
           .when(port.isin(*DETECTED_TEXT), F.element_at(_lit_map(DETECTED_TEXT), port))
           .when(port.isin(*quiet_ports), F.when(empty, quiet_empty).otherwise(quiet))
           .when(port.isin(*EMPTY_REPLY_TEXT) & empty, F.element_at(_lit_map(EMPTY_REPLY_TEXT), port))
           .otherwise(r))
    return strip_ws(F.when(protocol == "tcp", tcp).otherwise(r))


def version_of(banner: Column) -> Column:
    """Version text for vulnerability lookup: cut at 'protocol mismatch', collapse white space."""
    marker = "protocol mismatch"
    # substring_index keeps the whole text when the exact lower-case marker is absent
    cut = F.when(F.lower(banner).contains(marker), strip_ws(F.substring_index(banner, marker, 1)))
    return collapse_ws(F.coalesce(cut, banner))


def is_version_text(banner: Column) -> Column:
    return (F.length(banner) > 0) & banner.rlike(r"^[\p{L}\p{N}]") & banner.rlike(r"\p{Nd}+\.\p{Nd}+")


def cve_ids(text: Column) -> Column:
    """Distinct CVE identifiers in a text, sorted (upper-case 'CVE-' only)."""
    return F.array_sort(F.array_distinct(F.regexp_extract_all(text, F.lit(CVE_PATTERN), 0)))


def _pieces(text: Column) -> Column:
    """Distinct pieces of one to three characters of a text."""
    def of_size(n: int) -> Column:
        return F.transform(F.sequence(F.lit(1), F.length(text)), lambda i: F.substr(text, i, F.lit(n)))

    return F.array_distinct(F.concat(of_size(1), of_size(2), of_size(3)))


def cve_lookup(versions: DataFrame, feed: DataFrame) -> DataFrame:
    """(version, cves): identifiers of feed rows whose summary holds every word of the version.

    Words may stand anywhere in a summary, also inside other words.  Each
    version is joined with the feed on one piece of three characters (fewer in
    shorter words): the one that the fewest summaries hold.  The words of the
    pairs found that way are then looked up in full.
    """
    v = versions.filter(F.col("version") != "").select("version").distinct()
    words = F.filter(F.split(F.lower("version"), " "), lambda w: w != "")
    rows = feed.select(F.lower("summary").alias("_text"), F.concat_ws(" ", "cve_id", "summary").alias("_ids_text"),
                       F.xxhash64("cve_id", "summary").alias("_row"))
    held = rows.select("_row", F.explode(_pieces(F.col("_text"))).alias("_piece"))
    asked = v.select("version", F.explode(F.array_distinct(F.flatten(F.transform(words, lambda w: F.transform(
        F.sequence(F.lit(1), F.greatest(F.length(w) - 2, F.lit(1))), lambda i: F.substr(w, i, F.lit(3))))))).alias("_piece"))
    common = held.join(asked.select("_piece").distinct(), "_piece", "left_semi").groupBy("_piece").agg(
        F.count(F.lit(1)).alias("_n"))
    rarest = asked.join(common, "_piece", "left").groupBy("version").agg(
        F.min(F.struct(F.coalesce("_n", F.lit(0)).alias("n"), F.col("_piece").alias("piece"))).alias("_best"))
    pairs = rarest.select("version", F.col("_best.piece").alias("_piece")).join(held, "_piece").select("version", "_row")
    found = pairs.join(rows, "_row").filter(F.forall(words, lambda w: F.col("_text").contains(w)))
    ids = found.select("version", F.explode(F.regexp_extract_all("_ids_text", F.lit(CVE_PATTERN), 0)).alias("_id"))
    lists = ids.groupBy("version").agg(F.array_sort(F.collect_set("_id")).alias("cves"))
    return v.join(lists, "version", "left").select(
        "version", F.coalesce("cves", F.array().cast("array<string>")).alias("cves"))


def service_name(port: Column, protocol: Column) -> Column:
    """Registered TCP service name ('' when none); 'udp' for UDP."""
    name = F.element_at(_lit_map(TCP_SERVICE_NAMES), port)
    return F.when(protocol == "udp", F.lit("udp")).otherwise(F.coalesce(name, F.lit("")))


def probe_family(port: Column) -> Column:
    return F.coalesce(F.element_at(_lit_map(PROBE_FAMILIES), port), F.lit("default"))


def ttl_of(text: Column) -> Column:
    digits = F.regexp_extract(text, r"(?i)TTL=(\d+)", 1)
    return F.when(digits != "", digits.try_cast("int"))


def os_of(text: Column) -> Column:
    ttl = ttl_of(text)
    guess = F.coalesce(F.element_at(_lit_map(TTL_OS), ttl), F.lit(UNKNOWN_OS))
    return F.when(text.isNull(), None).when(ttl.isNull(), F.lit(NO_TTL)).otherwise(guess)


def report_rows(requests: DataFrame, lookups: DataFrame, obs: DataFrame, feed: DataFrame) -> DataFrame:
    """(scan_id, target, protocol, port, service, banner, version, cves) per open planned port."""
    keys = ["scan_id", "target", "protocol", "port"]
    planned = planned_only(latest_per_key(obs, keys).filter(F.col("state") == "open"), requests, lookups)
    with_banner = planned.withColumn("banner", effective_banner(F.col("banner"), F.col("port"), F.col("protocol")))
    with_version = with_banner.withColumn("version", version_of(F.col("banner")))
    cves = cve_lookup(with_version.select("version"), feed)
    out = join_lookup(with_version, cves, "version", "left")
    return out.select(
        *keys, service_name(F.col("port"), F.col("protocol")).alias("service"), "banner", "version",
        F.when(F.col("banner") == "", F.array().cast("array<string>"))
        .otherwise(F.coalesce(F.col("cves"), F.array().cast("array<string>"))).alias("cves"))


def latest_reputation(rep: DataFrame) -> DataFrame:
    """One record per address: latest fetched_at, ties to the larger total_reports."""
    best = F.max(F.struct(F.col("fetched_at").alias("t"), F.col("total_reports").alias("tr"),
                          F.struct(*[F.col(c) for c in rep.columns]).alias("r")))
    return rep.groupBy("ip_address").agg(best.alias("b")).select("b.r.*")


# Display fields of a reputation record, in display order.
REPUTATION_FIELDS = ["ip_address", "ip_version", "is_public", "country_code", "domain", "hostnames",
                     "abuse_confidence_score", "total_reports", "num_distinct_users", "is_tor",
                     "is_whitelisted", "usage_type", "isp", "last_reported_at"]


def reputation_text(rec: DataFrame) -> list[Column]:
    out = []
    for c in REPUTATION_FIELDS:
        t = rec.schema[c].dataType.simpleString()
        col = F.col(c)
        if t == "boolean":
            v = F.when(col, "True").when(~col, "False")
        elif t.startswith("array"):
            v = F.when(F.size(col) > 0, F.array_join(col, ", "))
        else:
            v = col.cast("string")
        out.append(F.coalesce(v, F.lit("N/A")).alias(c))
    return out
