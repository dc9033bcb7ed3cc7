"""Event-loss reconciliation on Spark.

Finds events that application nodes logged but that never reached the data
warehouse: select a log window, extract identifiers from ``key=value`` tokens,
align the warehouse side in time, match by account and report the rows and
distinct accounts lost on each node.  Every step is a lazy ``DataFrame``
transformation, so Catalyst prunes columns, pushes filters into the Parquet
scans and chooses the join strategy from measured sizes.
"""

from eventrecon.config import ReconcileParams

__all__ = ["ReconcileParams"]
