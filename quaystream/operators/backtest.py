"""How many alerts other thresholds would have raised over the reading history."""

from __future__ import annotations

import datetime as _dt
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quaystream.config import DEFAULT_CONFIG, TerminalConfig
from quaystream.operators import offline as K
from quaystream.operators import rules as RU
from quaystream.operators.events import PLACE

# Thresholds tried by default: °C, percent, km/h and minutes.
TRIALS = {"HIGH_TEMPERATURE": (8, 30, 85), "LOW_BATTERY": (10, 15, 25), "SPEED_VIOLATION": (15, 25, 30),
          "SENSOR_OFFLINE": (5, 15, 60)}
_RULES = {"HIGH_TEMPERATURE": ("high_temperature", RU.high_temperature_fires),
          "LOW_BATTERY": ("low_battery", RU.low_battery_fires),
          "SPEED_VIOLATION": ("speed_limit_kmh", RU.speed_violation_fires)}


def threshold_backtest(telemetry: DataFrame, as_of: _dt.datetime, trials: dict | None = None,
                       cfg: TerminalConfig = DEFAULT_CONFIG) -> DataFrame:
    """Alerts and alerting sensors per anomaly type and tried threshold; zeros where none fires.

    All thresholds are tried in the same pass over the readings, and those of
    the silence rule in one walk over each sensor's readings.
    """
    tried = sorted({(kind, float(x)) for kind, values in (trials or TRIALS).items() for x in values})

    def fired(rows: DataFrame, tests: list) -> DataFrame:
        marks = F.array(*[F.when(test, F.struct(F.lit(kind).alias("anomaly_type"), F.lit(x).alias("threshold")))
                          for kind, x, test in tests])
        return rows.select(*PLACE, "sensor_id", F.explode(F.filter(marks, lambda m: m.isNotNull())).alias("m")).select(
            *PLACE, "sensor_id", "m.*")

    single = [(kind, x, _RULES[kind][1](replace(cfg, **{_RULES[kind][0]: x}))) for kind, x in tried if kind in _RULES]
    silent = [(kind, x, K.opens_silence(as_of, replace(cfg, offline_minutes=x)))
              for kind, x in tried if kind == "SENSOR_OFFLINE"]
    parts = []
    if single:
        parts.append(fired(telemetry, single).distinct())  # copies of a record count once
    if silent:
        parts.append(fired(K.with_next_reading(telemetry, cfg), silent))
    hits = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    per_sensor = hits.groupBy("anomaly_type", "threshold", "sensor_id").agg(F.count(F.lit(1)).alias("n"))
    counts = per_sensor.groupBy("anomaly_type", "threshold").agg(
        F.sum("n").alias("alerts"), F.count(F.lit(1)).alias("sensors"))
    grid = telemetry.sparkSession.createDataFrame(tried, "anomaly_type string, threshold double")
    return grid.join(counts, ["anomaly_type", "threshold"], "left").fillna(0, ["alerts", "sensors"])
