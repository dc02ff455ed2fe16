"""Screening of raw records against a one-record-at-a-time Python model."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from quaystream.operators import validate as V
from tests import reference_models as M


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_screen_matches_python_model(spark, folder):
    from tests.conftest import data_dir

    root = data_dir(folder)
    msgs = pq.read_table(f"{root}/messages.parquet").to_pylist()
    vessels = {r["vessel_id"] for r in pq.read_table(f"{root}/vessels.parquet").to_pylist()}
    expected = {}
    for r in msgs:
        stage, reason, _, typed = M.screen(r["msg_value"], vessels)
        expected[(r["msg_partition"], r["msg_offset"])] = (stage, reason, typed)
    got = V.screen_messages(spark.read.parquet(f"{root}/messages.parquet"),
                            spark.read.parquet(f"{root}/vessels.parquet")).select(
        "msg_partition", "msg_offset", "stage", "reject_reason", "event_ts", "temperature", "sensor_id").collect()
    assert len(got) == len(expected)
    mismatches = []
    for row in got:
        stage, reason, typed = expected[(row["msg_partition"], row["msg_offset"])]
        if (row["stage"], row["reject_reason"]) != (stage, reason):
            mismatches.append((row["msg_partition"], row["msg_offset"], row["stage"], row["reject_reason"], stage, reason))
        elif typed is not None and stage == "accepted":
            assert row["event_ts"] == typed["event_ts"].replace(tzinfo=None)
            assert row["temperature"] == typed["temperature"]
            assert row["sensor_id"] == typed["sensor_id"]
    assert not mismatches, mismatches[:10]


def test_hand_cases(spark):
    # made-up payloads covering each validation outcome
    cases = [
        (b"not json", "parse_payloads", "not_json"),
        (b"\xff\xfe{}", "parse_payloads", "not_utf8"),
        (b'{"a": 1} trailing', "parse_payloads", "not_json"),
        (b'{"a": 1, "a": 2}', "parse_payloads", "not_json"),
        (b'{"t": NaN}', "parse_payloads", "not_json"),
        (b"[1]", "validate_payloads", "not_object"),
        (b'{"event_id": "x", "timestamp": 1}', "validate_payloads", "missing_field"),
        (b'{"event_id": "x", "sensor_id": 5, "timestamp": 1}', "validate_payloads", "bad_type"),
        (b'{"event_id": "x", "sensor_id": "s", "timestamp": 1, "temperature": "hot"}', "validate_payloads", "bad_type"),
        (b'{"event_id": "abc", "sensor_id": "s", "timestamp": 1}', "enforce_constraints", "bad_event_id"),
        (b'{"event_id": "{6BA7B810-9DAD-11D1-80B4-00C04FD430C8}", "sensor_id": "s", "timestamp": "2026-05-30T00:00:00",'
         b' "zone": "PIER_9"}', "enforce_constraints", "bad_zone"),
        (b'{"event_id": "6ba7b8109dad11d180b400c04fd430c8", "sensor_id": "s", "timestamp": 1, "equipment_status": ""}',
         "enforce_constraints", "bad_status"),
        (b'{"event_id": "urn:uuid:6ba7b810-9dad-11d1-80b4-00c04fd430c8", "sensor_id": "s", "timestamp": 1,'
         b' "temperature": 1000}', "enforce_constraints", "overflow"),
        (b'{"event_id": "6ba7b810-9dad-11d1-80b4-00c04fd430c8", "sensor_id": "s", "timestamp": 1,'
         b' "container_id": "C1", "vessel_id": "NOPE"}', "check_vessel_refs", "unknown_vessel"),
        (b'{"event_id": "6ba7b810-9dad-11d1-80b4-00c04fd430c8", "sensor_id": "s", "timestamp": 1,'
         b' "vessel_id": "NOPE", "temperature": "21.5", "extra": {"k": 1}}', "accepted", None),
    ]
    rows = [(0, i, None, None, v) for i, (v, _, _) in enumerate(cases)]
    msgs = spark.createDataFrame(rows, "msg_partition long, msg_offset long, msg_ts timestamp, msg_key string, msg_value binary")
    vessels = spark.createDataFrame([("V1",)], "vessel_id string")
    got = {r["msg_offset"]: (r["stage"], r["reject_reason"], r["event_uuid"])
           for r in V.screen_messages(msgs, vessels).collect()}
    for i, (_, stage, reason) in enumerate(cases):
        assert got[i][:2] == (stage, reason), (i, got[i])
    assert got[len(cases) - 1][2] == "6ba7b810-9dad-11d1-80b4-00c04fd430c8"


def test_numbers_in_other_spellings(spark):
    # made-up values of a number field: JSON text, and the number read from it (None: refused)
    values = [("5", 5.0), ("1e2", 100.0), ("true", 1.0), ("false", 0.0), ('"5.5"', 5.5), ('"+5"', 5.0), ('".5"', 0.5),
              ('"true"', None), ('"5\\n"', None), ('" 5"', None), ('"NaN"', None), ('""', None), ("[5]", None), ("{}", None),
              ("1e400", None)]
    rows = [(0, k, '{"event_id": "e", "sensor_id": "s", "timestamp": 1, "humidity": %s}' % text)
            for k, (text, _) in enumerate(values)]
    messages = spark.createDataFrame(rows, "msg_partition long, msg_offset long, msg_value string")
    got = {r.msg_offset: (r.humidity, r.reject_reason) for r in V.validate_payloads(messages).collect()}
    assert got == {k: (n, "bad_type" if n is None else None) for k, (_, n) in enumerate(values)}
