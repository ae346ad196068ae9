"""Port changes, attacked services, feature ranks by sensor and published configurations."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from flowsentry.operators import exposure
from flowsentry.plans import features, recon, watch, watch_sql
from flowsentry.sources.tables import read_table

from .compare import assert_same

WHERE = pytest.mark.parametrize("where", ["sf0.01", "odd"])


@WHERE
def test_port_changes(spark, data_root, duck_factory, where):
    d = f"{data_root}/{where}"
    assert_same(watch.port_changes(spark, d), duck_factory(d, ["port_observations"]), watch_sql.PORT_CHANGES_SQL,
                ["target", "protocol", "port", "changed_at", "previous_at", "change", "scan_id"])


def test_port_changes_over_days(spark):
    # observations made up for the test: two at one moment, a null state, a late row, a quiet day between
    at = lambda day, hour: dt.datetime(2026, 3, day, hour)
    rows = [(1, 1, "open", at(1, 5)), (2, 1, "closed", at(1, 5)), (3, 2, "open", at(1, 9)), (5, 3, None, at(4, 1)),
            (4, 4, "open", at(4, 2)), (6, 5, "open", None)]
    table = spark.createDataFrame([("h", "tcp", 80, *r) for r in rows],
                                  "target string, protocol string, port int, obs_id long, scan_id long, state string, "
                                  "observed_at timestamp_ntz")
    got = {(r.changed_at, r.previous_at, r.change, r.scan_id) for r in exposure.port_changes(table).collect()}
    assert got == {(at(4, 1), at(1, 9), "closed", 3), (at(4, 2), at(4, 1), "opened", 4)}
    assert exposure.port_changes(table.limit(0)).collect() == []


@WHERE
def test_attacked_services(spark, data_root, duck_factory, where):
    d = f"{data_root}/{where}"
    report = recon.stored_report(spark, d)
    flows = read_table(spark, d, "flow_records")
    # Flows sent to reported services, so that every class of the table reaches some
    service = report.select("target", "port").distinct().orderBy("target", "port").limit(40).collect()
    place = F.pmod(F.xxhash64("flow_id"), F.lit(len(service))).cast("int")
    flows = flows.withColumns({"dst_ip": F.get(F.lit([s.target for s in service]), place),
                               "dst_port": F.get(F.lit([s.port for s in service]), place)})
    con = duck_factory(d, [])
    con.register("report", report.select("target", "protocol", "port", "cves").toArrow())
    con.register("flow_records", flows.select("dst_ip", "dst_port", "protocol", "label", "ts").toArrow())
    got = exposure.attacked_services(report, flows)
    assert got.count() > 5
    assert_same(got, con, watch_sql.ATTACKED_SERVICES_SQL)


@WHERE
def test_ranks_are_those_of_each_sensor_alone(spark, data_root, tmp_path, where):
    d = f"{data_root}/{where}"
    flows = read_table(spark, d, "flow_records")
    ranked = watch.rank_features_per_sensor(spark, d).orderBy("rank").collect()
    sensors = {r.sensor for r in ranked}
    assert {r.sensor for r in flows.filter("label IS NOT NULL").select("sensor").distinct().collect()} == sensors
    for i, sensor in enumerate(sorted(sensors, key=str)[:2]):
        flows.filter(F.col("sensor").eqNullSafe(F.lit(sensor))).write.parquet(f"{tmp_path}/{i}/flow_records.parquet")
        alone = {r.feature: r.f_score for r in features.anova_f_scores(spark, f"{tmp_path}/{i}").collect()}
        own = [r for r in ranked if r.sensor == sensor]
        assert [r.rank for r in own] == list(range(1, 11))
        assert [r.f_score for r in own] == pytest.approx(sorted(alone.values(), reverse=True)[:10], rel=1e-6, abs=1e-9)
        assert all(r.f_score == pytest.approx(alone[r.feature], rel=1e-6, abs=1e-9) for r in own)


@WHERE
def test_published_configs(spark, data_root, duck_factory, tmp_path, where):
    d = f"{data_root}/{where}"
    got = watch.publish_model_configs(spark, d, str(tmp_path))
    assert_same(got, duck_factory(d, ["model_bundles"]), watch_sql.PUBLISH_MODEL_CONFIGS_SQL)
    run = next(tmp_path.iterdir())
    without = {r.version for r in read_table(spark, str(run), "versions_without_bundle").collect()}
    every = {r.version for r in read_table(spark, d, "model_bundles").filter("version IS NOT NULL").collect()}
    assert without.isdisjoint({r.version for r in got.collect()}) and without <= every
