"""Paged reads from a log search API as a partitioned Spark data source.

The search API answers "messages of these streams containing this phrase in
``[from, to)``" one page at a time: ``offset`` and ``size`` select a slice of
the matches, newest first, and the body is headed CSV
``timestamp,source,message``.  The server refuses offsets at or beyond its
paging cap, so one request sequence can never return more than ``cap`` rows.

The source splits the search window into time slices, one input partition
each, so executors fetch slices in parallel.  A task pages through its slice
until a short page.  If the slice still has full pages when the next offset
would reach the cap, the task drops what it read of that slice and reads
both halves of it instead, recursively, so no slice is ever truncated
(``paged_slice_refinement``).  A response other than 200 fails the task, and
Spark's task retry re-reads the slice from its start.

The transport is a callable ``transport(request) -> (status, body_bytes)``;
``request`` is a dict with ``streams``, ``phrase``, ``from``, ``to``,
``to_inclusive``, ``offset`` and ``size``.  An HTTP transport would post it
with a token taken from the environment of the executor, never from reader
options.
"""

from __future__ import annotations

import datetime as dt
import sys

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession


# Code of this module that runs in tasks is shipped to the executors by value,
# so executors need PySpark only, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SCAN_SCHEMA = (
    "slice_start timestamp, slice_end timestamp, page_offset int, record_no int, "
    "timestamp string, source string, message string"
)


class SearchRequestFailed(RuntimeError):
    pass


def _slices(start: dt.datetime, end: dt.datetime, step: dt.timedelta) -> list[tuple[dt.datetime, dt.datetime, bool]]:
    """Half-open slices ``[s, e)`` covering ``[start, end]``; the last one includes ``end``."""
    out = []
    s = start
    while s + step < end:
        out.append((s, s + step, False))
        s += step
    out.append((s, end, True))
    return out


def read_slice(transport, records, streams, phrase, start, end, inclusive, size, cap, min_span):
    """Rows ``(slice_start, slice_end, page_offset, record_no, ts, source, message)`` of one slice."""
    rows = []
    offset = 0
    while True:
        if offset + size > cap:
            if end - start <= min_span:
                raise SearchRequestFailed(f"slice {start}..{end} has more than {cap} matches")
            mid = start + (end - start) / 2
            return (read_slice(transport, records, streams, phrase, start, mid, False, size, cap, min_span)
                    + read_slice(transport, records, streams, phrase, mid, end, inclusive, size, cap, min_span))
        request = {
            "streams": list(streams), "phrase": phrase, "from": start.isoformat(), "to": end.isoformat(),
            "to_inclusive": inclusive, "offset": offset, "size": size,
        }
        status, body = transport(request)
        if status != 200:
            raise SearchRequestFailed(f"search request failed with HTTP {status}")
        page = list(records(body))
        rows.extend((start, end, offset, r[0], r[1], r[2], r[3]) for r in page)
        if len(page) < size:
            return rows
        offset += size


class HttpSearchTransport:
    """Posts search requests to a log server's CSV export endpoint.

    The request body carries the streams, the phrase as a query, an absolute
    time range, the fields ``timestamp``, ``source`` and ``message`` and the
    page offset and size.  The API token is read on the executor from the
    environment variable ``token_env`` (never from reader options or logs) and
    sent as HTTP basic credentials with the password ``token``, the usual
    convention for token access to such servers.  TLS certificates are
    verified.  Any failure is returned as its HTTP status, which fails the task.

    ``to_bound`` asks for an exclusive end on all slices but the last; a
    server that ignores it and includes both ends returns a row lying exactly
    on an inner slice boundary from both slices.
    """

    def __init__(self, url: str, token_env: str = "LOG_SEARCH_TOKEN", timeout_seconds: float = 60.0):
        self.url = url
        self.token_env = token_env
        self.timeout_seconds = timeout_seconds

    def body(self, request: dict) -> dict:
        end_op = "]" if request["to_inclusive"] else ")"
        return {
            "streams": list(request["streams"]),
            "query_string": {"type": "elasticsearch", "query_string": f'message:"{request["phrase"]}"'},
            "timerange": {"type": "absolute", "from": request["from"], "to": request["to"], "to_bound": end_op},
            "fields_in_order": ["timestamp", "source", "message"],
            "offset": request["offset"],
            "limit": request["size"],
        }

    def __call__(self, request: dict):
        import base64
        import json
        import os
        import urllib.error
        import urllib.request

        token = os.environ.get(self.token_env, "")
        auth = base64.b64encode(f"{token}:token".encode()).decode()
        req = urllib.request.Request(
            self.url, data=json.dumps(self.body(request)).encode(), method="POST",
            headers={"Content-Type": "application/json", "Accept": "text/csv", "Authorization": f"Basic {auth}",
                     "X-Requested-By": "eventrecon"},
        )
        try:
            with urllib.request.urlopen(req, timeout=self.timeout_seconds) as resp:
                return resp.status, resp.read()
        except urllib.error.HTTPError as err:
            return err.code, err.read()


def log_search_source(transport):
    """A Spark data source class reading through ``transport``.

    The class is built per transport so that the transport travels with it to
    the executors; register it with ``spark.dataSource.register``.
    """
    from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

    from eventrecon.sources.export_pages import body_records

    class SlicePartition(InputPartition):
        def __init__(self, start, end, inclusive):
            super().__init__((start, end, inclusive))
            self.start, self.end, self.inclusive = start, end, inclusive

    class Reader(DataSourceReader):
        def __init__(self, options):
            self.streams = [s for s in options.get("streams", "").split(",") if s]
            self.phrase = options.get("phrase", "")
            self.start = dt.datetime.fromisoformat(options["from"])
            self.end = dt.datetime.fromisoformat(options["to"])
            self.step = dt.timedelta(seconds=float(options.get("slice_seconds", "21600")))
            self.size = int(options.get("page_size", "1000"))
            self.cap = int(options.get("max_offset", "10000"))
            self.min_span = dt.timedelta(seconds=float(options.get("min_slice_seconds", "0.001")))

        def partitions(self):
            return [SlicePartition(s, e, inc) for s, e, inc in _slices(self.start, self.end, self.step)]

        def read(self, partition):
            yield from read_slice(transport, body_records, self.streams, self.phrase, partition.start,
                                  partition.end, partition.inclusive, self.size, self.cap, self.min_span)

    class LogSearch(DataSource):
        @classmethod
        def name(cls):
            return "log_search"

        def schema(self):
            return SCAN_SCHEMA

        def reader(self, schema):
            return Reader(self.options)

    return LogSearch


def scan_log_search(spark: SparkSession, transport, streams, phrase: str, start: dt.datetime, end: dt.datetime,
                    slice_hours: float = 6.0, page_size: int = 1000, max_offset: int = 10000) -> DataFrame:
    """Raw records of every matching message in ``[start, end]``, one partition per slice."""
    spark.dataSource.register(log_search_source(transport))
    return (
        spark.read.format("log_search")
        .option("streams", ",".join(streams))
        .option("phrase", phrase)
        .option("from", start.astimezone(dt.timezone.utc).isoformat())
        .option("to", end.astimezone(dt.timezone.utc).isoformat())
        .option("slice_seconds", str(slice_hours * 3600))
        .option("page_size", str(page_size))
        .option("max_offset", str(max_offset))
        .load()
    )
