"""Recon report queries over collected scan requests, lookups, pings and port observations."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import net
from ..functions.text import shorten
from ..operators import recon
from ..session import fresh_run_dir, shared_root
from ..sources.tables import read_table

log = logging.getLogger(__name__)


def _t(spark, data_dir, name):
    return read_table(spark, data_dir, name)


def _resolved(spark, data_dir):
    return recon.resolve(_t(spark, data_dir, "scan_requests"), _t(spark, data_dir, "host_lookups"))


def resolve_targets(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each scan's target classified as network, address or name, names resolved.

    Targets without an address are also written to ``unresolved_targets`` in a
    new folder of the job.
    """
    res = _resolved(spark, data_dir)
    run = fresh_run_dir(spark, "resolve_targets", out_dir)
    res.filter(F.col("kind") == "unresolved").write.parquet(f"{run}/unresolved_targets")
    return res


def expand_cidr(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Host addresses of every CIDR scan target (network and broadcast excluded below /31).

    Specs that are no IPv4 network are written to ``invalid_networks`` in a new
    folder of the job.
    """
    hosts, bad = recon.expand_networks(_resolved(spark, data_dir))
    bad.write.parquet(f"{fresh_run_dir(spark, 'expand_cidr', out_dir)}/invalid_networks")
    return hosts


def scan_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (scan, target, protocol, port) a scan request asks to probe."""
    return recon.scan_plan(_t(spark, data_dir, "scan_requests"), _t(spark, data_dir, "host_lookups"))


def is_public_ip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each observed address is globally routable."""
    addrs = (_t(spark, data_dir, "port_observations").select(F.col("target").alias("address"))
             .union(_t(spark, data_dir, "ping_replies").select(F.col("host").alias("address"))).distinct())
    return net.with_public(addrs, "address")


def host_liveness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per scan and host: replies and whether any reply carried a TTL."""
    pings = _t(spark, data_dir, "ping_replies")
    answered = F.coalesce(F.col("reply_text").rlike(r"(?i)ttl=\d"), F.lit(False))
    return pings.groupBy("scan_id", "host").agg(
        F.count(F.lit(1)).cast("bigint").alias("replies"), F.max(answered).alias("live"))


def os_from_ttl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Operating-system guess of each ping reply from its TTL."""
    pings = _t(spark, data_dir, "ping_replies")
    return pings.select("reply_id", "host", recon.ttl_of(F.col("reply_text")).alias("ttl"),
                        recon.os_of(F.col("reply_text")).alias("os"))


def service_for_port(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registered service name of every observed (protocol, port)."""
    obs = _t(spark, data_dir, "port_observations").select("protocol", "port").distinct()
    return obs.select("protocol", "port", recon.service_name(F.col("port"), F.col("protocol")).alias("service"))


def probe_family(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probe family of every observed TCP port."""
    ports = _t(spark, data_dir, "port_observations").filter(F.col("protocol") == "tcp").select("port").distinct()
    return ports.select("port", recon.probe_family(F.col("port")).alias("family"))


def open_ports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Port observations that found an open port."""
    return _t(spark, data_dir, "port_observations").filter(F.col("state") == "open")


def _open_obs(spark, data_dir):
    return open_ports(spark, data_dir)


def effective_banner(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reported banner of every open-port observation."""
    obs = _open_obs(spark, data_dir)
    return obs.select("obs_id", "port", "protocol",
                      recon.effective_banner(F.col("banner"), F.col("port"), F.col("protocol")).alias("banner"))


def version_from_banner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Version text of every open-port observation's banner."""
    b = effective_banner(spark, data_dir)
    return b.select("obs_id", "banner", recon.version_of(F.col("banner")).alias("version"))


def is_version_banner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each banner looks like a product version string."""
    b = effective_banner(spark, data_dir)
    return b.select("obs_id", "banner", recon.is_version_text(F.col("banner")).alias("is_version"))


def extract_cves(spark: SparkSession, data_dir: str) -> DataFrame:
    """CVE identifiers mentioned in each feed summary."""
    feed = _t(spark, data_dir, "cve_feed")
    return feed.select("cve_id", recon.cve_ids(F.col("summary")).alias("mentioned"))


def cve_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """CVE identifiers related to each distinct version seen on open ports."""
    versions = version_from_banner(spark, data_dir)
    return recon.cve_lookup(versions, _t(spark, data_dir, "cve_feed"))


def stored_report(spark, data_dir):
    """The rows of the report, computed once and kept in the checkpoint folder."""
    shared_root(spark)
    return recon.report_rows(_t(spark, data_dir, "scan_requests"), _t(spark, data_dir, "host_lookups"),
                             _t(spark, data_dir, "port_observations"), _t(spark, data_dir, "cve_feed")).checkpoint()


def recon_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per open planned port: service, banner, version and related CVEs.

    A new folder of the job also gets the targets that name no host
    (``target_errors``), the reputation of public targets (``reputation``), a
    summary per scan (``summary``) and the report as JSON lines, CSV and text
    (``export_json``, ``export_csv``, ``export_text``).
    """
    run = fresh_run_dir(spark, "recon", out_dir)
    report = stored_report(spark, data_dir)
    recon.target_errors(_resolved(spark, data_dir)).write.parquet(f"{run}/target_errors")
    reputation_enrich(spark, data_dir).write.parquet(f"{run}/reputation")
    _summary(spark, data_dir, report).write.parquet(f"{run}/summary")
    write_json(report_json(report), f"{run}/export_json")
    write_csv(report_csv(report), f"{run}/export_csv")
    write_text(report_text(report), f"{run}/export_text")
    log.info("recon job written to %s", run)
    return report


def reputation_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reputation display fields of every public scan target ('N/A' when unknown)."""
    shared_root(spark)
    ranges = recon.plan_ranges(_t(spark, data_dir, "scan_requests"), _t(spark, data_dir, "host_lookups"))
    # materialise the distinct targets: otherwise the address test is pushed below the
    # distinct into the resolution expressions and repeated for every use of the target
    targets = ranges.select("target").distinct().checkpoint(eager=True)
    public = net.with_public(targets, "target", "_public").filter("_public").drop("_public")
    latest = recon.latest_reputation(_t(spark, data_dir, "ip_reputation"))
    joined = public.join(latest, public["target"] == latest["ip_address"], "left")
    return joined.select("target", *recon.reputation_text(latest))


def port_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open ports per scan and target with banners cut to 40 characters."""
    rep = stored_report(spark, data_dir)
    return rep.select("scan_id", "target", F.concat_ws("/", F.col("port").cast("string"), "protocol").alias("port_proto"),
                      F.lit("open").alias("state"), "service", shorten("banner", 40, 37).alias("banner_short"))


def report_json(report: DataFrame) -> DataFrame:
    return report.select("scan_id", "target", "protocol", "port", "service", "banner", "version",
                         F.col("cves").alias("mitre_cves"), F.lit("").alias("deepseek_info"))


def report_csv(report: DataFrame) -> DataFrame:
    return report.select(F.col("port").alias("Port"), F.col("service").alias("Service"),
                         F.col("banner").alias("Banner"), F.col("version").alias("Version"),
                         F.array_join("cves", ", ").alias("MITRE_CVEs"), F.lit("").alias("Deepseek_Info"),
                         "scan_id", "target", "protocol")


def report_text(report: DataFrame) -> DataFrame:
    lines = F.array(
        F.concat(F.lit("Port: "), F.col("port").cast("string")),
        F.concat(F.lit("Service: "), F.col("service")),
        F.concat(F.lit("Banner: "), F.col("banner")),
        F.concat(F.lit("Version: "), F.col("version")),
        F.concat(F.lit("MITRE CVEs: "), F.array_join("cves", ", ")),
        F.lit("Deepseek Info: "),
        F.lit("-" * 40))
    return report.select("scan_id", "target", "protocol", "port", F.posexplode(lines).alias("i", "line")).select(
        "scan_id", "target", "protocol", "port", (F.col("i") + 1).cast("int").alias("line_no"), "line")


def write_json(df: DataFrame, path: str) -> None:
    df.write.json(path)


def write_csv(df: DataFrame, path: str) -> None:
    # one file with a header; quoting keeps delimiters, quotes and line breaks intact
    (df.coalesce(1).write.option("header", True).option("quoteAll", False).option("escape", '"')
     .option("multiLine", True).csv(path))


def write_text(df: DataFrame, path: str) -> None:
    ordered = df.orderBy("scan_id", "target", "protocol", "port", "line_no")
    ordered.select("line").coalesce(1).write.text(path)


def _export(spark, data_dir, out_dir, builder, writer, job):
    rep = stored_report(spark, data_dir)
    out = builder(rep)
    run = fresh_run_dir(spark, job, out_dir)
    writer(out, run)
    return out


def export_scan_json(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The recon report as JSON lines, one record per open port."""
    return _export(spark, data_dir, out_dir, report_json, write_json, "export_scan_json")


def export_scan_csv(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The recon report as one CSV file with a header."""
    return _export(spark, data_dir, out_dir, report_csv, write_csv, "export_scan_csv")


def export_scan_text(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The recon report as a plain-text file, seven lines per open port."""
    return _export(spark, data_dir, out_dir, report_text, write_text, "export_scan_text")


def scan_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per scan: distinct targets planned, open ports reported, observation time span."""
    return _summary(spark, data_dir, stored_report(spark, data_dir))


def _summary(spark, data_dir, report):
    reqs = _t(spark, data_dir, "scan_requests")
    targets = recon.target_counts(reqs, _t(spark, data_dir, "host_lookups"))
    report = report.groupBy("scan_id").agg(F.count(F.lit(1)).alias("open_ports"))
    obs = _t(spark, data_dir, "port_observations").groupBy("scan_id").agg(
        ((F.unix_micros(F.max("observed_at").cast("timestamp")) - F.unix_micros(F.min("observed_at").cast("timestamp")))
         / F.lit(1_000_000.0)).alias("elapsed_seconds"))
    out = reqs.select("scan_id").join(targets, "scan_id", "left").join(report, "scan_id", "left").join(obs, "scan_id", "left")
    return out.select("scan_id", F.coalesce("targets_scanned", F.lit(0)).cast("bigint").alias("targets_scanned"),
                      F.coalesce("open_ports", F.lit(0)).cast("bigint").alias("open_ports"), "elapsed_seconds")


def host_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per reported host: open ports, distinct related CVEs, worst CVSS and abuse score."""
    rep = stored_report(spark, data_dir)
    ports = rep.groupBy("target").agg(F.countDistinct("protocol", "port").alias("open_ports"))
    cves = rep.select("target", F.explode("cves").alias("cve_id")).distinct()
    feed = _t(spark, data_dir, "cve_feed").select("cve_id", "cvss")
    worst = cves.join(feed, "cve_id", "left").groupBy("target").agg(
        F.count("cve_id").alias("distinct_cves"), F.max("cvss").alias("max_cvss"))
    abuse = reputation_enrich(spark, data_dir).select(
        "target", F.col("abuse_confidence_score").try_cast("int").alias("abuse_confidence_score"))
    out = ports.join(worst, "target", "left").join(abuse, "target", "left")
    return out.select("target", F.col("open_ports").cast("bigint"),
                      F.coalesce("distinct_cves", F.lit(0)).cast("bigint").alias("distinct_cves"),
                      "max_cvss", "abuse_confidence_score")
