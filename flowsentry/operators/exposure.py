"""Changes of observed ports, and open services that attacks reach."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.classes import class_of

PORT = ["target", "protocol", "port"]
BENIGN = "BENIGN"
# Protocol numbers of flows by the names that scans use.
PROTOCOL_NUMBERS = {"tcp": 6, "udp": 17}


def port_changes(observations: DataFrame) -> DataFrame:
    """One row for each observation whose port was open before and is closed now, or the other way round.

    Observations without a time have no place in the order and are left out;
    of several at one moment the smallest ``obs_id`` counts.  States are
    compared within each day, and between days by the last state of each day,
    so a port that is watched all the time is spread over many tasks.
    """
    first = F.min(F.struct(F.col("obs_id").isNull(), "obs_id", F.coalesce(F.col("state") == "open", F.lit(False)).alias("open"),
                           "scan_id"))
    seen = (observations.filter("observed_at IS NOT NULL").groupBy(*PORT, "observed_at").agg(first.alias("o"))
            .select(*PORT, "observed_at", F.to_date("observed_at").alias("day"), "o.open", "o.scan_id"))
    state = F.struct("open", "observed_at")
    days = seen.groupBy(*PORT, "day").agg(F.max_by(state, "observed_at").alias("last"))
    days = days.select(*[F.col(c).alias(f"_{c}") for c in (*PORT, "day")],
                       F.lag("last").over(Window.partitionBy(*PORT).orderBy("day")).alias("earlier"))
    seen = seen.withColumn("before", F.lag(state).over(Window.partitionBy(*PORT, "day").orderBy("observed_at")))
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in (*PORT, "day")]
    before = F.coalesce("before", "earlier")
    return (seen.join(days, same).withColumn("before", before).filter(F.col("before.open") != F.col("open"))
            .select(*PORT, F.col("observed_at").alias("changed_at"), F.col("before.observed_at").alias("previous_at"),
                    F.when(F.col("open"), "opened").otherwise("closed").alias("change"), "scan_id"))


def attacked_services(report: DataFrame, flows: DataFrame) -> DataFrame:
    """Reported services that attack flows reach: how many, of which classes, the latest, and the known CVEs.

    Flows are counted per destination and class before they meet the services,
    so a host under heavy attack is a few rows.
    """
    services = report.groupBy(*PORT).agg(F.flatten(F.collect_set("cves")).alias("cves"))
    services = services.withColumn("cves", F.array_sort(F.array_distinct("cves")))
    name = F.create_map(*[F.lit(x) for name, number in PROTOCOL_NUMBERS.items() for x in (number, name)])
    attacks = (flows.withColumn("_class", class_of("label")).filter(F.col("_class") != BENIGN)
               .select(F.col("dst_ip").alias("target"), name[F.col("protocol").cast("int")].alias("protocol"),
                       F.col("dst_port").cast("int").alias("port"), "_class", "ts")
               .filter("protocol IS NOT NULL")
               .groupBy(*PORT, "_class").agg(F.count(F.lit(1)).alias("n"), F.max("ts").alias("ts")))
    reached = attacks.groupBy(*PORT).agg(
        F.sum("n").alias("attack_flows"), F.array_sort(F.collect_set("_class")).alias("attack_classes"),
        F.max("ts").alias("last_attack"))
    return reached.join(services, PORT).select(*PORT, "attack_flows", "attack_classes", "last_attack", "cves")
