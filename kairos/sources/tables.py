"""Declared schemas of the input tables and readers that apply them.

Reading with a declared schema (instead of trusting whatever a file says)
keeps types stable across deliveries: a file that drifts fails loudly at
the scan instead of silently changing a column's type downstream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_L, _I, _D, _S = T.LongType(), T.IntegerType(), T.DoubleType(), T.StringType()
_TS, _DT, _B = T.TimestampNTZType(), T.DateType(), T.BooleanType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "series_points": _schema(
        ("point_id", _L), ("series_id", _S), ("ds", _TS), ("y", _D), ("flag_var", _I),
        ("numeric_var", _I), ("category_var", _S), ("is_holiday", _I),
        ("advertisement_spend", _D), ("recorded_at", _TS)),
    "series_nodes": _schema(
        ("series_id", _S), ("branch_name", _S), ("region", _S), ("opened_on", _DT)),
    "planned_inputs": _schema(
        ("plan_id", _L), ("series_id", _S), ("ds", _TS), ("flag_var", _I), ("numeric_var", _I),
        ("category_var", _S), ("is_holiday", _I), ("advertisement_spend", _D),
        ("planned_at", _TS)),
    "passengers": _schema(
        ("passenger_id", _L), ("pclass", _I), ("name", _S), ("sex", _S), ("age", _D),
        ("sibsp", _I), ("parch", _I), ("ticket", _S), ("fare", _D), ("cabin", _S),
        ("embarked", _S), ("survived", _I)),
    "members": _schema(
        ("member_id", _L), ("name", _S), ("kana", _S), ("email", _S), ("age", _I),
        ("prefecture", _S), ("joined_at", _TS)),
    "posts": _schema(
        ("post_id", _L), ("author_id", _L), ("title", _S), ("body", _S), ("created_at", _TS),
        ("updated_at", _TS), ("published_at", _TS), ("is_published", _B), ("image", _S)),
    "post_edits": _schema(
        ("edit_id", _L), ("post_id", _L), ("op", _S), ("author_id", _L), ("title", _S),
        ("body", _S), ("published_at", _TS), ("edited_at", _TS)),
    "trial_log": _schema(
        ("trial_uid", _L), ("study", _S), ("model", _S), ("direction", _S), ("worker", _S),
        ("trial_number", _I), ("state", _S), ("params", _S), ("value", _D),
        ("started_at", _TS), ("finished_at", _TS)),
    "alert_feeds": _schema(
        ("feed_id", _L), ("kind", _S), ("area", _S), ("fetched_at", _TS), ("payload", _S)),
    "uploads": _schema(
        ("upload_id", _L), ("title", _S), ("file_path", _S), ("uploaded_at", _TS),
        ("content", _S)),
    "shipments": _schema(
        ("shipment_id", _L), ("ship_date", _DT), ("route", _S), ("weight", _D), ("volume", _D),
        ("trucks", _I), ("cost", _D), ("loaded_at", _TS)),
}

# Columns a table must carry before a job may start.
REQUIRED: dict[str, tuple[str, ...]] = {
    "series_points": ("series_id", "ds", "y", "point_id", "recorded_at"),
    "shipments": ("shipment_id", "ship_date", "route"),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of ``data_dir`` with its declared schema when there is one."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


def check_columns(df: DataFrame, name: str) -> DataFrame:
    """Fail early when a table lacks a column its jobs depend on."""
    missing = [c for c in REQUIRED.get(name, ()) if c not in df.columns]
    if missing:
        raise ValueError(f"table {name} lacks required columns: {missing}")
    return df
