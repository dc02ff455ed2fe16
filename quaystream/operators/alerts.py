"""Chat alert texts, the alert outbox and its dispatch.

Alerts use the terminal operators' French four-line layout. Dispatch happens on
the executors, one Arrow batch at a time, through a sender the caller supplies;
without both a bot id and a chat id nothing is sent, and a failed send is
logged, reported and skipped.
"""

from __future__ import annotations

import json
import logging
import urllib.request
from collections.abc import Callable

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

import quaystream

from quaystream.config import DEFAULT_CONFIG, TerminalConfig
from quaystream.functions.text import spaced_label

log = logging.getLogger(__name__)
ALERT_URL_CONF = "spark.quaystream.alerts.url"

# The delivery loop runs on executors, which need not have the package installed.
cloudpickle.register_pickle_by_value(quaystream)

# Fixed lines of the operators' alert layout (French), as the chat channel shows them.
RULE_ALERT_TITLE = "🚨 *Nouvelle Anomalie : "
SEVERITY_LINE = "Sévérité : `"
SENSOR_LINE = "Capteur : `"
DETAILS_LINE = "Détails : "
UNKNOWN_ZONE = "Inconnue"
OFFLINE_ALERT_TITLE = "⚠️ *Alerte Capteur Hors Ligne*"
OFFLINE_DETAILS = "Le capteur ne répond plus depuis plus de {minutes} minutes."


def _sensor_line(sensor_id: Column, zone: Column) -> Column:
    return F.concat(F.lit(SENSOR_LINE), sensor_id, F.lit("` (Zone: "), spaced_label(zone, UNKNOWN_ZONE), F.lit(")"))


def rule_alert_text(anomaly_type: Column, severity: Column, sensor_id: Column, zone: Column,
                    description: Column) -> Column:
    return F.concat_ws(
        "\n",
        F.concat(F.lit(RULE_ALERT_TITLE), F.translate(anomaly_type, "_", " "), F.lit("*")),
        F.concat(F.lit(SEVERITY_LINE), severity, F.lit("`")),
        _sensor_line(sensor_id, zone),
        F.concat(F.lit(DETAILS_LINE), description),
    )


def offline_alert_text(sensor_id: Column, zone: Column, cfg: TerminalConfig = DEFAULT_CONFIG) -> Column:
    return F.concat_ws(
        "\n",
        F.lit(OFFLINE_ALERT_TITLE),
        F.lit(SEVERITY_LINE + "HIGH`"),
        _sensor_line(sensor_id, zone),
        F.lit(DETAILS_LINE + OFFLINE_DETAILS.format(minutes=cfg.offline_minutes)),
    )


def anomaly_alerts(anomalies: DataFrame) -> DataFrame:
    """One alert per logged reading anomaly; no throttling or de-duplication."""
    rows = anomalies.filter(F.col("anomaly_type") != "SENSOR_OFFLINE")
    return rows.select("id", "sensor_id", "anomaly_type", rule_alert_text(
        F.col("anomaly_type"), F.col("severity"), F.col("sensor_id"), F.col("zone"),
        F.col("description")).alias("message"))


def offline_alerts(anomalies: DataFrame, cfg: TerminalConfig = DEFAULT_CONFIG) -> DataFrame:
    """One alert per logged sensor-offline anomaly; the stored severity is not used."""
    rows = anomalies.filter(F.col("anomaly_type") == "SENSOR_OFFLINE")
    return rows.select("id", "sensor_id", "anomaly_type",
                       offline_alert_text(F.col("sensor_id"), F.col("zone"), cfg).alias("message"))


def alert_text(cfg: TerminalConfig = DEFAULT_CONFIG) -> Column:
    """The alert of an anomaly-log row of either kind."""
    return F.when(F.col("anomaly_type") == "SENSOR_OFFLINE", offline_alert_text(
        F.col("sensor_id"), F.col("zone"), cfg)).otherwise(rule_alert_text(
            F.col("anomaly_type"), F.col("severity"), F.col("sensor_id"), F.col("zone"), F.col("description")))


def outbox_rows(log_rows: DataFrame, bot_id: str, chat_id: str, cfg: TerminalConfig = DEFAULT_CONFIG) -> DataFrame:
    """Alert messages of anomaly-log rows, addressed to the configured bot and chat."""
    return log_rows.select(F.lit(bot_id).alias("bot_id"), F.lit(chat_id).alias("chat_id"), "sensor_id",
                           "anomaly_type", alert_text(cfg).alias("message"))


def http_sender(url: str, timeout: float = 5.0):
    """A sender that POSTs each alert as JSON to the chat bot service."""

    def send(body: dict) -> None:
        req = urllib.request.Request(url, data=json.dumps(body).encode("utf-8"),
                                     headers={"Content-Type": "application/json"})
        with urllib.request.urlopen(req, timeout=timeout):
            pass

    return send


def delivery_report(outbox: DataFrame, send) -> DataFrame:
    """Send every outbox alert from the executors and report each outcome.

    Alerts without both a bot id and a chat id are skipped, as is everything
    when there is no sender; a failed send is logged and reported, and the
    next alert goes on.
    """
    def deliver(frames):
        for pdf in frames:
            status = []
            for row in pdf.itertuples(index=False):
                if not row.bot_id or not row.chat_id or send is None:
                    status.append("skipped")
                    continue
                try:
                    send({"bot_id": row.bot_id, "chat_id": row.chat_id, "sensor_id": row.sensor_id,
                          "anomaly_type": row.anomaly_type, "message": row.message})
                    status.append("sent")
                except Exception as exc:  # one failed alert must not stop the others
                    log.error("alert for sensor %s not delivered: %s", row.sensor_id, exc)
                    status.append(f"failed: {exc}")
            yield pd.DataFrame({"sensor_id": pdf["sensor_id"], "anomaly_type": pdf["anomaly_type"],
                                "status": status})

    return outbox.mapInPandas(deliver, "sensor_id string, anomaly_type string, status string")


def configured_ids(spark) -> tuple[str | None, str | None]:
    """The bot and chat id set for the session."""
    return (spark.conf.get("spark.quaystream.alerts.bot_id", None),
            spark.conf.get("spark.quaystream.alerts.chat_id", None))


def configured_sender(spark):
    """The HTTP sender named by ``spark.quaystream.alerts.url``, or None."""
    url = spark.conf.get(ALERT_URL_CONF, None)
    return http_sender(url) if url else None


# Reference SQL (DuckDB) of the alert texts of logged anomalies.
_ZONE_TEXT_SQL = "CASE WHEN zone IS NULL OR zone = '' THEN 'Inconnue' ELSE replace(zone, '_', ' ') END"
ANOMALY_ALERTS_SQL = f"""
SELECT id, sensor_id, anomaly_type,
       '🚨 *Nouvelle Anomalie : ' || replace(anomaly_type, '_', ' ') || '*' || chr(10)
       || 'Sévérité : `' || severity || '`' || chr(10)
       || 'Capteur : `' || sensor_id || '` (Zone: ' || {_ZONE_TEXT_SQL} || ')' || chr(10)
       || 'Détails : ' || description AS message
FROM anomalies WHERE anomaly_type <> 'SENSOR_OFFLINE'
"""
OFFLINE_ALERTS_SQL = f"""
SELECT id, sensor_id, anomaly_type,
       '⚠️ *Alerte Capteur Hors Ligne*' || chr(10) || 'Sévérité : `HIGH`' || chr(10)
       || 'Capteur : `' || sensor_id || '` (Zone: ' || {_ZONE_TEXT_SQL} || ')' || chr(10)
       || 'Détails : Le capteur ne répond plus depuis plus de 5 minutes.' AS message
FROM anomalies WHERE anomaly_type = 'SENSOR_OFFLINE'
"""
