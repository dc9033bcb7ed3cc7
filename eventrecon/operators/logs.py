"""Log-side operators: window selection, identifier extraction, paging."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventrecon.config import ID_FIELDS, ReconcileParams
from eventrecon.functions.messages import field_value, na_to_null, typed_key, with_id_fields

# Stream lists up to this size become an IN list that the Parquet scan evaluates;
# larger lists are applied with a semi join instead.
MAX_INLINE_STREAMS = 1000

WINDOW_COLUMNS = ("message_id", "timestamp", "source", "stream_id", "message")
RAW_COLUMNS = ("timestamp", "source", "message")


def page_order(ts: str = "timestamp") -> list[Column]:
    """Stable paging order: newest first, then node and message, nulls last."""
    return [F.col(ts).desc_nulls_last(), F.col("source").asc_nulls_last(), F.col("message").asc_nulls_last()]


def stream_ids_titled(log_streams: DataFrame, title: str) -> DataFrame:
    """Ids of the streams with this exact title."""
    return log_streams.where(F.col("title") == F.lit(title)).select("stream_id").distinct()


def resolve_streams(log_streams: DataFrame, title: str) -> tuple[str, ...] | DataFrame:
    """Stream ids for a title, as a literal tuple when the catalogue match is small.

    A literal list lets the scan evaluate ``stream_id IN (...)`` itself.  When
    more than :data:`MAX_INLINE_STREAMS` streams share the title, the ids are
    returned as a DataFrame and applied with a semi join.
    """
    ids = [r.stream_id for r in stream_ids_titled(log_streams, title).limit(MAX_INLINE_STREAMS + 1).collect()]
    if len(ids) > MAX_INLINE_STREAMS:
        return stream_ids_titled(log_streams, title)
    return tuple(sorted(ids))


def filter_streams(logs: DataFrame, streams) -> DataFrame:
    """Keep messages of the given streams (ids as a sequence or a one-column DataFrame).

    ``None`` keeps every stream.
    """
    if streams is None:
        return logs
    if isinstance(streams, DataFrame):
        return logs.join(streams.select("stream_id"), "stream_id", "left_semi")
    streams = list(streams)
    if not streams:
        return logs.where(F.lit(False))
    return logs.where(F.col("stream_id").isin(streams))


def filter_phrase(logs: DataFrame, phrase: str) -> DataFrame:
    """Keep messages containing the phrase as a case-sensitive substring."""
    return logs.where(F.col("message").contains(phrase))


def filter_time(logs: DataFrame, start: dt.datetime, end: dt.datetime, ts: str = "timestamp") -> DataFrame:
    """Keep rows with ``start <= ts <= end``."""
    return logs.where(F.col(ts).between(F.lit(start), F.lit(end)))


def cap_newest(window: DataFrame, max_rows: int | None) -> DataFrame:
    """Keep the first ``max_rows`` rows in :func:`page_order` (all rows when None)."""
    if max_rows is None:
        return window
    return window.orderBy(*page_order()).limit(max_rows)


FROM_PARAMS = object()


def select_log_window(logs: DataFrame, params: ReconcileParams, streams=FROM_PARAMS) -> DataFrame:
    """Messages of the chosen streams containing the phrase within the lookback.

    Repeated rows stay.  ``streams`` overrides ``params.streams``: a sequence of
    ids, a DataFrame of ids, or None for every stream.
    """
    streams = params.streams if streams is FROM_PARAMS else streams
    w = filter_time(filter_phrase(filter_streams(logs, streams), params.phrase), params.window_start, params.as_of)
    w = w.select(*WINDOW_COLUMNS)
    return cap_newest(w, params.max_rows)


def with_key(window: DataFrame, key: str = "payment_account_id", name: str | None = None) -> DataFrame:
    """Append the typed key (exact BIGINT, null when not an integer) as column ``name``."""
    return window.withColumn(name or key, typed_key(field_value("message", key)))


def with_device(df: DataFrame, verbatim: bool = False) -> DataFrame:
    """Append ``device_id`` from the message; NA words become null unless ``verbatim``."""
    raw = field_value("message", "device_id")
    return df.withColumn("device_id", raw if verbatim else na_to_null(raw))


def keyed_window(window: DataFrame, key: str = "payment_account_id", verbatim_device: bool = False) -> DataFrame:
    """Window rows with the typed key and the device id; the message is dropped."""
    return with_device(with_key(window, key), verbatim_device).drop("message")


def parsed_logs(logs: DataFrame, fields=ID_FIELDS) -> DataFrame:
    """Every log row with its identifier fields as verbatim text."""
    return with_id_fields(logs.select("message_id", "timestamp", "source", "message"), "message", fields).drop("message")


def typed_log_keys(logs: DataFrame, key: str = "payment_account_id") -> DataFrame:
    """Raw key text and its exact integer value, for every log row."""
    return (
        logs.select("message_id", field_value("message", key).alias("raw_value"))
        .withColumn(key, typed_key("raw_value"))
    )


def limit_logs(window: DataFrame, offset: int, size: int) -> DataFrame:
    """One page of the window in :func:`page_order`, as a paged search returns it."""
    return window.select(*RAW_COLUMNS).orderBy(*page_order()).offset(offset).limit(size)


def preview_logs(window: DataFrame, n: int = 5, fields=ID_FIELDS) -> DataFrame:
    """The first ``n`` window rows, newest first, with their identifiers as text."""
    head = window.select(*RAW_COLUMNS).orderBy(*page_order()).limit(n)
    return with_id_fields(head, "message", fields)


def earliest_log_time(window: DataFrame) -> DataFrame:
    """One row: earliest window timestamp (null when empty) and the row count."""
    return window.agg(F.min("timestamp").alias("earliest"), F.count(F.lit(1)).alias("rows"))
