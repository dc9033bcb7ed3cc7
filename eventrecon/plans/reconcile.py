"""The reconciliation of one log window against the warehouse.

``Reconciliation`` wires the operators into one lazy graph::

    logs --streams, phrase, time--> window --key, device--> keyed ----+
      |                              |                                 |
      |                              +--min(timestamp)--+              |
    warehouse --date, event, key>0--> delivered --------+-> aligned -> keys
                                                                       |
    keyed x keys -> merged, missing, status counts, losses per node <--+

Every report is a property returning a DataFrame; nothing runs until an
action.  ``persist()`` caches the keyed window and the delivered keys when
several reports are written from one run, so the sources are scanned once.
"""

from __future__ import annotations

from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame

from eventrecon.config import ReconcileParams
from eventrecon.operators import logs as L
from eventrecon.operators import matching as M
from eventrecon.operators import warehouse as W


class Reconciliation:
    def __init__(self, logs: DataFrame | None, warehouse: DataFrame, params: ReconcileParams, streams=L.FROM_PARAMS,
                 window: DataFrame | None = None):
        """``window`` replaces the window selection when the log rows arrive already
        selected (for example from search-API exports)."""
        self.logs = logs
        self._window = window
        self.warehouse = warehouse
        self.params = params
        self.streams = params.streams if streams is L.FROM_PARAMS else streams
        self._cached: list[DataFrame] = []

    @property
    def key(self) -> str:
        return self.params.key

    @cached_property
    def window(self) -> DataFrame:
        """Window rows: message_id, timestamp, source, stream_id, message."""
        if self._window is not None:
            return self._window
        return L.select_log_window(self.logs, self.params, self.streams)

    @cached_property
    def raw(self) -> DataFrame:
        """The raw report: timestamp, source, message of every window row."""
        return self.window.select(*L.RAW_COLUMNS)

    @cached_property
    def parsed(self) -> DataFrame:
        """Window rows with the identifier fields as verbatim text."""
        return L.with_id_fields(self.raw, "message", self.params.fields)

    @cached_property
    def keyed(self) -> DataFrame:
        """message_id, timestamp, source, stream_id, typed key and device id."""
        return L.keyed_window(self.window, self.key)

    @cached_property
    def delivered(self) -> DataFrame:
        p = self.params
        return W.delivered_events(self.warehouse, p.date_bound, p.event, self.key)

    @cached_property
    def aligned(self) -> DataFrame:
        return W.align_to_log_start(self.delivered, self.window)

    @cached_property
    def keys(self) -> DataFrame:
        return M.delivered_keys(self.aligned, self.key)

    @cached_property
    def merged(self) -> DataFrame:
        cols = ["timestamp", "source", self.key, "device_id"]
        return M.match_events(self.keyed.select(*cols), self.aligned, self.key)

    @cached_property
    def missing(self) -> DataFrame:
        cols = ["timestamp", "source", self.key, "device_id"]
        return M.missing_events(self.keyed, self.keys, self.key).select(*cols)

    @cached_property
    def losses(self) -> DataFrame:
        return M.losses_by_source(self.keyed, self.keys, self.key)

    def status_counts(self, node: str | None = None) -> DataFrame:
        node = node if node is not None else self.params.node
        if node is None:
            raise ValueError("no node given for the status counts")
        return M.accounts_by_status(self.keyed, self.keys, node, self.key)

    def persist(self) -> "Reconciliation":
        """Cache the keyed window and delivered keys for several reports of one run."""
        for df in (self.keyed, self.keys):
            df.persist(StorageLevel.MEMORY_AND_DISK)
            self._cached.append(df)
        return self

    def unpersist(self) -> None:
        for df in self._cached:
            df.unpersist()
        self._cached.clear()

    def reports(self) -> dict[str, DataFrame]:
        """The four row-level reports and two summaries of the run."""
        out = {
            "raw": self.raw,
            "parsed": self.parsed,
            "merged": self.merged,
            "missing": self.missing,
            "losses": self.losses,
        }
        if self.params.node is not None:
            out["status_counts"] = self.status_counts()
        return out
