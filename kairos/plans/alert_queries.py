"""Stored weather responses flattened into readable digests.

The payloads are JSON text. An absent field and a field holding JSON null
read differently (a default versus 'None'), so each object's key list is
checked with ``json_object_keys`` before its value is taken; everything
runs as JVM expressions over arrays (``transform``, ``array_join``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kairos.sources.tables import read_table

# Fields of an alert block and the text used when a field is absent.
ALERT_FIELDS = [("Event", "event", "Unknown"), ("Area", "areaDesc", "Unknown"),
                ("Severity", "severity", "Unknown"), ("Description", "description", "No description available"),
                ("Instructions", "instruction", "No specific instructions provided")]
NO_ALERT_DATA = "Unable to fetch alerts or no alerts found."
NO_ALERTS = "No active alerts for this state."
NO_FORECAST = "Unable to fetch detailed forecast."
PERIODS_SHOWN = 5
BLOCK_SEPARATOR = "\n---\n"
NONE_TEXT = "None"


def _has_key(obj_json: Column, key: str) -> Column:
    return F.coalesce(F.array_contains(F.json_object_keys(obj_json), F.lit(key)), F.lit(False))


def _field(obj_json: Column, key: str) -> Column:
    return F.get_json_object(obj_json, f"$.{key}")


def _alert_block(feature: Column) -> Column:
    props = F.get_json_object(feature, "$.properties")
    parts = [F.lit("\n")]
    for label, key, default in ALERT_FIELDS:
        value = F.when(~_has_key(props, key), F.lit(default)).otherwise(
            F.coalesce(_field(props, key), F.lit(NONE_TEXT)))
        parts += [F.lit(f"{label}: "), value, F.lit("\n")]
    return F.concat(*parts)


def alert_messages(feeds: DataFrame) -> DataFrame:
    """One message per alerts feed: a block per feature, or the no-data / no-alerts text."""
    payload = F.col("payload")
    features = F.from_json(F.get_json_object(payload, "$.features"), "array<string>")
    blocks = F.array_join(F.transform(features, _alert_block), BLOCK_SEPARATOR)
    message = (F.when(~_has_key(payload, "features"), F.lit(NO_ALERT_DATA))
               .when(F.coalesce(F.size(features), F.lit(0)) <= 0, F.lit(NO_ALERTS))
               .otherwise(blocks))
    return feeds.where(F.col("kind") == "alerts").select("feed_id", "area", "fetched_at", message.alias("message"))


def alert_digest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readable alert messages per stored feed, with defaults for missing fields."""
    return alert_messages(read_table(spark, data_dir, "alert_feeds"))


def _period_block(period: Column) -> Column:
    def v(key):
        return F.coalesce(_field(period, key), F.lit(NONE_TEXT))
    return F.concat(F.lit("\n"), v("name"), F.lit(":\nTemperature: "), v("temperature"), F.lit("°"),
                    v("temperatureUnit"), F.lit("\nWind: "), v("windSpeed"), F.lit(" "), v("windDirection"),
                    F.lit("\nForecast: "), v("detailedForecast"), F.lit("\n"))


def forecast_digests(feeds: DataFrame) -> DataFrame:
    """The first five periods of each forecast feed as one text, with the block count."""
    payload = F.col("payload")
    props = F.get_json_object(payload, "$.properties")
    periods = F.from_json(F.get_json_object(payload, "$.properties.periods"), "array<string>")
    shown = F.slice(periods, 1, PERIODS_SHOWN)
    ok = _has_key(props, "periods") & periods.isNotNull()
    text = F.when(ok, F.array_join(F.transform(shown, _period_block), BLOCK_SEPARATOR)).otherwise(F.lit(NO_FORECAST))
    count = F.when(ok, F.size(shown)).otherwise(F.lit(0)).cast("int")
    return feeds.where(F.col("kind") == "forecast").select("feed_id", "area", "fetched_at",
                                                           count.alias("periods"), text.alias("text"))


def forecast_periods_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readable text of the first five periods of each stored forecast."""
    return forecast_digests(read_table(spark, data_dir, "alert_feeds"))
