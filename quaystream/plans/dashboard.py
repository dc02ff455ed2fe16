"""The operators' dashboard from the stored lake, every panel as of the same committed batch."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaystream.config import DEFAULT_AS_OF, DEFAULT_CONFIG, TerminalConfig
from quaystream.functions.timegrid import seconds_since, ts_lit
from quaystream.operators import reports as R
from quaystream.operators import status as D
from quaystream.plans import cycle
from quaystream.plans import ingest as I
from quaystream.plans import stored_reports as SR
from quaystream.sources import lake as L
from quaystream.sources.tables import read_table


def newest_open(log: DataFrame, as_of: _dt.datetime, size: int = 20) -> DataFrame:
    """The newest unresolved anomalies as one array, with a human age label."""
    order = [F.col("detected_at").desc(), *(F.col(c).asc_nulls_last() for c in ("sensor_id", "anomaly_type", "severity", "zone"))]
    top = log.filter(~F.col("is_resolved")).orderBy(*order).limit(size).select(
        "anomaly_type", "severity", "sensor_id", "zone", "detected_at",
        D.age_label(seconds_since(ts_lit(as_of), F.col("detected_at"))).alias("age"))
    rank = F.struct(-F.unix_micros("detected_at"), "sensor_id", "anomaly_type", "severity", F.col("zone").isNull(), "zone")
    rows = top.agg(F.sort_array(F.collect_list(F.struct(rank.alias("rank"), F.struct(*top.columns).alias("row")))).alias("r"))
    return rows.select(F.transform("r", lambda x: x["row"]).alias("open_anomalies"))


def dashboard(spark: SparkSession, root: str, lake: str, as_of: _dt.datetime = DEFAULT_AS_OF,
              cfg: TerminalConfig = DEFAULT_CONFIG, upto: int | None = None) -> DataFrame:
    """One row of headline figures, zone panel and open anomalies; the sensor panel is stored beside it.

    Everything is read as of committed batch ``upto`` (default: the newest when the job starts),
    so a batch committed meanwhile changes no panel.
    """
    upto = L.last_commit(spark, lake) if upto is None else upto
    sensors, containers = (SR.committed_state(spark, lake, n, upto) for n in ("sensors", "containers"))
    log = cycle.anomaly_log(spark, lake, read_table(spark, root, "anomalies"), cfg, upto)
    board = D.sensor_health_board(SR.sensor_health(spark, lake, as_of, cfg, upto))
    L.write_snapshot(board, lake, "sensor_panel", upto)
    kpis = R.kpis(containers, log, sensors, read_table(spark, root, "vessels"))
    zone = F.struct(F.col("zone").isNull().alias("last"), "zone", "total_events_1h", "anomaly_count",
                    D.zone_level(F.col("anomaly_count")).alias("level"))
    zones = SR.live_zone_stats(spark, lake, as_of, cfg, upto).agg(F.sort_array(F.collect_list(zone)).alias("z")).select(
        F.transform("z", lambda z: z.dropFields("last")).alias("zones"))
    # three tables of one row each
    return (kpis.select(F.struct(*kpis.columns).alias("kpis")).crossJoin(zones).crossJoin(newest_open(log, as_of))
            .select(ts_lit(as_of).alias("snapshot_ts"), "kpis", "zones", "open_anomalies"))


def dashboard_from_lake(spark: SparkSession, root: str, lake: str | None = None, as_of: _dt.datetime = DEFAULT_AS_OF,
                        cfg: TerminalConfig = DEFAULT_CONFIG) -> DataFrame:
    """The dashboard of an existing lake; without one, the topic is ingested into the job's own lake first."""
    if lake is None:
        lake = L.lake_root(spark, "dashboard_from_lake", root)
        I.ingest_batch(spark, root, lake, cfg=cfg)
    return dashboard(spark, root, lake, as_of, cfg)


def sensor_panel(spark: SparkSession, lake: str) -> DataFrame:
    """The sensor panel that belongs to the newest dashboard, stalest sensors first."""
    stored = L.read_tier(spark, lake, "sensor_panel")
    newest = stored.agg(F.max("batch")).first()[0]
    return L.read_snapshot(spark, lake, "sensor_panel", newest).orderBy("position")
