"""Streams equal their batch counterparts, and reruns add nothing."""

from __future__ import annotations

import datetime as dt
import os
import shutil

from pyspark.sql import functions as F

from quaystream.plans import batch as B
from quaystream.plans import ingest as I
from quaystream.streaming import jobs as J
from quaystream.streaming import containers as C


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_movement_stream_equals_batch(spark, odd_dir, scratch_dir):
    streamed = C.movement_stream(spark, odd_dir, scratch_dir)
    batch = B.unexpected_movement(spark, odd_dir).select("msg_partition", "msg_offset", "event_id", "container_id",
                                                         "distance_m")
    assert _same(streamed, batch)


def test_offline_stream_equals_replay_at_last_event(spark, odd_dir, scratch_dir):
    streamed = J.offline_stream(spark, odd_dir, scratch_dir)
    last = spark.read.parquet(f"{odd_dir}/telemetry.parquet").agg(F.max("event_ts")).first()[0]
    replay = B.offline_episodes(spark, odd_dir, as_of=last.replace(tzinfo=dt.timezone.utc)).select(
        "sensor_id", "last_event_ts", "detected_at")
    assert _same(streamed, replay)


def test_state_streams_equal_batch_and_restart_adds_nothing(spark, odd_dir, scratch_dir):
    first = C.container_state_stream(spark, odd_dir, scratch_dir)
    assert _same(first, B.container_state(spark, odd_dir))
    again = C.container_state_stream(spark, odd_dir, scratch_dir)
    assert _same(again, first)
    sensors = J.sensor_state_stream(spark, odd_dir, scratch_dir + "-s")
    assert _same(sensors, B.sensor_state(spark, odd_dir))


def test_ingest_is_idempotent_and_stream_equals_batch(spark, odd_dir, scratch_dir):
    once = sorted(I.ingest_batch(spark, odd_dir, scratch_dir + "-b").collect())
    twice = sorted(I.ingest_batch(spark, odd_dir, scratch_dir + "-b").collect())
    assert once == twice
    streamed = sorted(J.ingest_stream(spark, odd_dir, scratch_dir + "-s").collect())
    assert streamed == once
    quarantined = spark.read.parquet(scratch_dir + "-b/quarantine").count()
    messages = spark.read.parquet(f"{odd_dir}/messages.parquet").count()
    assert quarantined + len(once) == messages


def test_streams_take_readings_in_any_order_and_twice(spark, odd_dir, scratch_dir):
    """The newest arrivals come first, older ones later, and copies of the first file last."""
    root = os.path.join(scratch_dir, "tables")
    tel = spark.read.parquet(f"{odd_dir}/telemetry.parquet")
    cuts = tel.selectExpr("percentile_approx(unix_micros(msg_ts), array(0.3, 0.6))").first()[0]
    part = sum((F.unix_micros("msg_ts") > c).cast("int") for c in cuts)
    for i in (2, 0, 1, 2):
        tel.filter(part == i).coalesce(1).write.mode("append").parquet(os.path.join(root, "telemetry.parquet"))
    for name in ("sensors", "containers"):
        shutil.copy(f"{odd_dir}/{name}.parquet", os.path.join(root, f"{name}.parquet"))
    sent = os.path.join(scratch_dir, "sent")

    def send(alert):
        with open(sent, "a") as out:
            out.write(alert["message"].replace("\n", " ") + "\n")

    assert _same(J.sensor_state_stream(spark, root, os.path.join(scratch_dir, "s")), B.sensor_state(spark, odd_dir))
    assert _same(C.container_state_stream(spark, root, os.path.join(scratch_dir, "c")), B.container_state(spark, odd_dir))
    moved = B.unexpected_movement(spark, odd_dir).select("msg_partition", "msg_offset", "event_id", "container_id",
                                                         "distance_m")
    assert _same(C.movement_stream(spark, root, os.path.join(scratch_dir, "m")), moved)
    alerts = C.alert_stream(spark, root, os.path.join(scratch_dir, "a"), bot_id="bot", chat_id="chat", send=send)
    hits = B.detect_anomalies(spark, odd_dir)
    place = ["msg_partition", "msg_offset", "sensor_id", "anomaly_type"]
    assert _same(alerts.select(*place), hits.select(*place))
    with open(sent) as lines:
        assert {r.message.replace("\n", " ") for r in alerts.collect()} <= {line.rstrip("\n") for line in lines}


def test_bronze_replays_through_the_jsonl_reader(spark, odd_dir, scratch_dir):
    from quaystream.plans import lake_jobs as LJ
    from quaystream.sources.topic import as_messages, read_telemetry

    lake = os.path.join(scratch_dir, "lake")
    LJ.write_bronze(spark, odd_dir, lake)
    replay = read_telemetry(spark, os.path.join(lake, "bronze"), fmt="jsonl")
    original = read_telemetry(spark, odd_dir)
    decoded = original.join(replay.select("msg_partition", "msg_offset"), ["msg_partition", "msg_offset"], "left_semi")
    assert _same(replay, decoded.select(*replay.columns))
    assert as_messages(replay).columns == ["msg_partition", "msg_offset", "msg_ts", "msg_key", "msg_value"]


def test_delta_state_with_compaction_equals_batch(spark, odd_dir, scratch_dir, monkeypatch):
    """Four micro-batches: a base, deltas of touched keys only, and a compacted base."""
    from quaystream.sources import lake as L

    monkeypatch.setattr(I, "COMPACT_EVERY", 2)
    tel = spark.read.parquet(f"{odd_dir}/telemetry.parquet")
    cuts = tel.selectExpr("percentile_approx(unix_micros(msg_ts), array(0.25, 0.5, 0.75))").first()[0]
    root = os.path.join(scratch_dir, "tables")
    table = os.path.join(root, "telemetry.parquet")
    bounds = [None, *cuts, None]
    for i in range(4):
        part = tel
        if bounds[i] is not None:
            part = part.filter(F.unix_micros("msg_ts") > bounds[i])
        if bounds[i + 1] is not None:
            part = part.filter(F.unix_micros("msg_ts") <= bounds[i + 1])
        part.coalesce(1).write.mode("append").parquet(table)
    for name in ("sensors", "containers"):
        shutil.copy(f"{odd_dir}/{name}.parquet", os.path.join(root, f"{name}.parquet"))
    lake = os.path.join(scratch_dir, "lake")
    streamed = C.container_state_stream(spark, root, lake)
    assert _same(streamed, B.container_state(spark, odd_dir))
    bases = sorted(r["batch"] for r in spark.read.parquet(os.path.join(lake, "commits")).filter("base").collect())
    assert bases == [0, 2]
    delta = spark.read.parquet(os.path.join(lake, "state_containers_delta")).filter("batch = 1").count()
    assert delta < spark.read.parquet(f"{odd_dir}/containers.parquet").count()
    assert L.last_commit(spark, lake) == 3


def _split_by_arrival(spark, odd_dir, scratch_dir, name, copies=("sensors", "containers", "vessels")):
    """Write table ``name`` as four files in arrival order, plus copies of the other tables."""
    tel = spark.read.parquet(f"{odd_dir}/{name}.parquet")
    cuts = tel.selectExpr("percentile_approx(unix_micros(msg_ts), array(0.25, 0.5, 0.75))").first()[0]
    root = os.path.join(scratch_dir, "tables")
    table = os.path.join(root, f"{name}.parquet")
    bounds = [None, *cuts, None]
    for i in range(4):
        part = tel
        if bounds[i] is not None:
            part = part.filter(F.unix_micros("msg_ts") > bounds[i])
        if bounds[i + 1] is not None:
            part = part.filter(F.unix_micros("msg_ts") <= bounds[i + 1])
        part.coalesce(1).write.mode("append").parquet(table)
    for other in copies:
        shutil.copy(f"{odd_dir}/{other}.parquet", os.path.join(root, f"{other}.parquet"))
    return root, tel


def test_offline_stream_over_several_batches(spark, odd_dir, scratch_dir):
    """Readings split by arrival into four micro-batches, late readings included."""
    root, tel = _split_by_arrival(spark, odd_dir, scratch_dir, "telemetry")
    streamed = J.offline_stream(spark, root, os.path.join(scratch_dir, "lake"))
    last = tel.agg(F.max("event_ts")).first()[0]
    replay = B.offline_episodes(spark, odd_dir, as_of=last.replace(tzinfo=dt.timezone.utc)).select(
        "sensor_id", "last_event_ts", "detected_at")
    missing = replay.exceptAll(streamed).count()
    extra = streamed.exceptAll(replay).count()
    assert (missing, extra) == (0, 0)


def test_offline_stream_takes_readings_in_any_order_and_twice(spark, odd_dir, scratch_dir):
    """The newest arrivals come first and older ones many batches late; copies of the first file come last."""
    tel = spark.read.parquet(f"{odd_dir}/telemetry.parquet")
    cuts = tel.selectExpr("percentile_approx(unix_micros(msg_ts), array(0.25, 0.5, 0.75))").first()[0]
    root = os.path.join(scratch_dir, "tables")
    part = sum((F.unix_micros("msg_ts") > c).cast("int") for c in cuts)
    for i in (3, 2, 1, 0, 3):
        tel.filter(part == i).coalesce(1).write.mode("append").parquet(os.path.join(root, "telemetry.parquet"))
    streamed = J.offline_stream(spark, root, os.path.join(scratch_dir, "lake"))
    last = tel.agg(F.max("event_ts")).first()[0]
    replay = B.offline_episodes(spark, odd_dir, as_of=last.replace(tzinfo=dt.timezone.utc)).select(
        "sensor_id", "last_event_ts", "detected_at")
    assert replay.count() > 0
    assert _same(streamed, replay)


def test_movement_and_ingest_streams_over_several_batches(spark, odd_dir, scratch_dir):
    root, _ = _split_by_arrival(spark, odd_dir, scratch_dir, "telemetry")
    moved = C.movement_stream(spark, root, os.path.join(scratch_dir, "lake-m"))
    batch = B.unexpected_movement(spark, odd_dir).select("msg_partition", "msg_offset", "event_id", "container_id",
                                                         "distance_m")
    assert _same(moved, batch)
    root2, _ = _split_by_arrival(spark, odd_dir, os.path.join(scratch_dir, "m"), "messages")
    streamed = sorted(J.ingest_stream(spark, root2, os.path.join(scratch_dir, "lake-i")).collect())
    once = sorted(I.ingest_batch(spark, odd_dir, os.path.join(scratch_dir, "lake-b")).collect())
    assert streamed == once
    state_s = spark.read.parquet(os.path.join(scratch_dir, "lake-b", "state_containers_base"))
    from quaystream.sources import lake as L
    streamed_state = L.read_state(spark, os.path.join(scratch_dir, "lake-i"), "containers",
                                  L.last_commit(spark, os.path.join(scratch_dir, "lake-i")))
    cols = ["container_id", "vessel_id", "current_lat", "current_lon", "prev_lat", "prev_lon", "is_flagged"]
    assert _same(streamed_state.select(*cols), state_s.select(*cols))


def test_a_backlog_is_taken_by_size_not_by_file(spark, odd_dir, scratch_dir):
    from quaystream.sources import lake as L
    from quaystream.sources.topic import BATCH_BYTES, BATCH_BYTES_CONF

    root = os.path.join(scratch_dir, "tables")
    spark.read.parquet(f"{odd_dir}/telemetry.parquet").repartition(6).write.parquet(f"{root}/telemetry.parquet")
    shutil.copy(f"{odd_dir}/sensors.parquet", f"{root}/sensors.parquet")
    before = spark.conf.get(BATCH_BYTES_CONF)
    try:
        for size, batches in ((BATCH_BYTES, 1), (1, 6)):
            spark.conf.set(BATCH_BYTES_CONF, str(size))
            lake = os.path.join(scratch_dir, str(size))
            assert _same(J.sensor_state_stream(spark, root, lake), B.sensor_state(spark, odd_dir))
            assert L.committed(spark, lake).count() == batches
    finally:
        spark.conf.set(BATCH_BYTES_CONF, before)
