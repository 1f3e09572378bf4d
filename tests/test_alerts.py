"""Alert and forecast digests against a plain-Python reading of the same payloads."""

from __future__ import annotations

import json
import os

import pyarrow.parquet as pq
import pytest

from sqlcheck import data_root
from kairos.plans import alert_queries as Q


def _load(payload):
    if payload is None:
        return None
    try:
        return json.loads(payload)
    except ValueError:
        return None


def _text(v):
    return "None" if v is None else str(v)


def python_alert(payload):
    data = _load(payload)
    if not isinstance(data, dict) or "features" not in data:
        return Q.NO_ALERT_DATA
    if not data["features"]:
        return Q.NO_ALERTS
    blocks = []
    for feature in data["features"]:
        props = (feature or {}).get("properties") or {}
        block = "\n"
        for label, key, default in Q.ALERT_FIELDS:
            block += f"{label}: {_text(props[key]) if key in props else default}\n"
        blocks.append(block)
    return "\n---\n".join(blocks)


def python_forecast(payload):
    data = _load(payload)
    props = data.get("properties") if isinstance(data, dict) else None
    if not isinstance(props, dict) or props.get("periods") is None:
        return 0, Q.NO_FORECAST
    shown = props["periods"][:5]
    blocks = []
    for p in shown:
        g = lambda k: _text(p.get(k))
        blocks.append(f"\n{g('name')}:\nTemperature: {g('temperature')}°{g('temperatureUnit')}\n"
                      f"Wind: {g('windSpeed')} {g('windDirection')}\nForecast: {g('detailedForecast')}\n")
    return len(blocks), "\n---\n".join(blocks)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_alerts_match_python(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    rows = pq.read_table(os.path.join(data_dir, "alert_feeds.parquet")).to_pylist()
    want = {r["feed_id"]: python_alert(r["payload"]) for r in rows if r["kind"] == "alerts"}
    got = {r["feed_id"]: r["message"] for r in Q.alert_digest_job(spark, data_dir).collect()}
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_forecasts_match_python(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    rows = pq.read_table(os.path.join(data_dir, "alert_feeds.parquet")).to_pylist()
    want = {r["feed_id"]: python_forecast(r["payload"]) for r in rows if r["kind"] == "forecast"}
    got = {r["feed_id"]: (r["periods"], r["text"]) for r in Q.forecast_periods_digest(spark, data_dir).collect()}
    assert got == want


def test_alert_edge_cases(spark):
    # Made-up payloads: absent vs null fields, empty list, cut-off JSON.
    payloads = [
        (1, '{"features": [{"properties": {"event": null, "areaDesc": "X"}}]}'),
        (2, '{"features": []}'),
        (3, '{"type": "x"}'),
        (4, '{"features": [{"properties": {"event": "F'),
        (5, None),
    ]
    df = spark.createDataFrame([(i, "alerts", "AA", None, p) for i, p in payloads],
                               "feed_id long, kind string, area string, fetched_at timestamp_ntz, payload string")
    got = {r["feed_id"]: r["message"] for r in Q.alert_messages(df).collect()}
    assert got == {i: python_alert(p) for i, p in payloads}
    assert got[1].startswith("\nEvent: None\nArea: X\nSeverity: Unknown\n")
