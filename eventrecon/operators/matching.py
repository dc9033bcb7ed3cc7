"""Matching window log rows to delivered warehouse rows by account.

Matching is by account only: one delivered row of an account covers all of its
log rows, whatever node, device or time.  Keys that are null, zero or negative
can never match (the delivered side holds positive keys only).  They are
joined on a spread of negative stand-in keys instead of their own value, so
they neither pile into one or two hot partitions of a shuffle join nor need a
second scan of the window to be handled apart.

Summaries never join raw rows.  Both sides are first reduced per key
(map-side partial aggregation collapses hot accounts before the shuffle), so a
key that holds a third of all rows costs one row per map task, not a skewed
partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventrecon.config import BOTH, LEFT_ONLY, RIGHT_ONLY

# Rows replicated from one input row are generated in chunks of this size, so
# no single array grows with the number of copies.
_REPLICATE_CHUNK = 1024


def delivered_keys(aligned: DataFrame, key: str = "payment_account_id") -> DataFrame:
    """Distinct positive keys of the aligned delivered rows."""
    return aligned.select(key).where(F.col(key) > 0).distinct()


# Relative standard deviation of approximate distinct counts: 1% keeps a 5% error bound
# beyond five standard deviations, for a 16 KB sketch per group.
APPROX_RSD = 0.01

# Rows whose key cannot match are spread over this many stand-in join keys.
_UNMATCHABLE_SPREAD = 4096


def join_key(df: DataFrame, key: str) -> Column:
    """The key where it can match; otherwise a negative stand-in taken from a hash of the row."""
    k = F.col(key)
    spread = -1 - F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(_UNMATCHABLE_SPREAD))
    return F.when(k > 0, k).otherwise(spread)


def _with_join_key(df: DataFrame, key: str) -> DataFrame:
    return df.withColumn("_jk", join_key(df, key))


def _keys_as_join_keys(keys: DataFrame, key: str) -> DataFrame:
    """The positive ``keys``, for joining.

    ``abs`` leaves them as they are, but hides that they are already partitioned
    by key.  Both sides of the join are then shuffled for it alone, which lets
    adaptive execution split the partition of a hot key.
    """
    return keys.where(F.col(key) > 0).select(F.abs(key).alias("_jk"))


def mark_delivered(df: DataFrame, keys: DataFrame, key: str = "payment_account_id") -> DataFrame:
    """Add ``_merge``: 'both' when the key is delivered, else 'left_only'.

    ``keys`` must be distinct, so no row is repeated.
    """
    hits = _keys_as_join_keys(keys, key).withColumn("_hit", F.lit(True))
    out = _with_join_key(df, key).join(hits, "_jk", "left").drop("_jk")
    label = F.when(F.col("_hit"), F.lit(BOTH)).otherwise(F.lit(LEFT_ONLY))
    return out.withColumn("_merge", label).drop("_hit")


def missing_events(keyed: DataFrame, keys: DataFrame, key: str = "payment_account_id") -> DataFrame:
    """Window rows whose key is null or not delivered; repeated rows stay (a left anti join)."""
    return _with_join_key(keyed, key).join(_keys_as_join_keys(keys, key), "_jk", "left_anti").drop("_jk")


def replicate(df: DataFrame, n: str) -> DataFrame:
    """Repeat each row ``n`` times (once when ``n`` is null or below 1).

    Two nested generators keep every generated array at most
    :data:`_REPLICATE_CHUNK` long.  The chunks are dealt out between them, so
    that the copies of one key or row are made by many tasks.  Their number is
    given, since Spark would size the tasks by the few rows that they start from.
    """
    c = _REPLICATE_CHUNK
    count = F.greatest(F.coalesce(F.col(n), F.lit(1)), F.lit(1))
    outer = F.explode(F.sequence(F.lit(0), F.floor((count - 1) / c).cast("int"))).alias("_chunk")
    df = df.select("*", outer)
    df = df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *df.columns)
    inner_len = F.least(F.lit(c), count - F.col("_chunk") * c).cast("int")
    return df.select("*", F.explode(F.sequence(F.lit(1), inner_len)).alias("_copy")).drop("_chunk", "_copy")


def match_events(keyed: DataFrame, aligned: DataFrame, key: str = "payment_account_id") -> DataFrame:
    """Left join of window rows to delivered rows, labelled 'both' or 'left_only'.

    Neither side is deduplicated: a row whose key has n delivered rows appears n
    times.  The delivered side is first reduced to (key, n), so the join stays
    one-to-one per key and the n copies are generated after it.
    """
    counts = aligned.where(F.col(key) > 0).groupBy(F.col(key).alias("_jk")).agg(F.count(F.lit(1)).alias("_n"))
    counts = counts.select(F.abs("_jk").alias("_jk"), "_n")  # as in _keys_as_join_keys
    joined = _with_join_key(keyed, key).join(counts, "_jk", "left").drop("_jk")
    label = F.when(F.col("_n") > 0, F.lit(BOTH)).otherwise(F.lit(LEFT_ONLY))
    cols = [c for c in keyed.columns]
    return replicate(joined.withColumn("_merge", label), "_n").select(*cols, "_merge")


def key_sources(keyed: DataFrame, key: str = "payment_account_id") -> DataFrame:
    """One row per key (null included): the set of non-null sources that logged it."""
    return keyed.groupBy(key).agg(F.collect_set("source").alias("_sources"))


def losses_by(keyed: DataFrame, keys: DataFrame, by: list[str], key: str = "payment_account_id",
              out: str = "lost_accounts", approx: bool = False) -> DataFrame:
    """Distinct lost keys per group of ``by`` columns (rows with a null ``by`` form no group).

    The window is reduced to one row per key with the set of groups that
    logged it, so the anti join shuffles one row per account and a hot account
    costs no more than any other.  ``approx`` counts with HyperLogLog++.
    """
    present = F.lit(True)
    for c in by:
        present = present & F.col(c).isNotNull()
    per_key = keyed.where(present).groupBy(key).agg(F.collect_set(F.struct(*by)).alias("_groups"))
    lost = missing_events(per_key, keys, key)
    count = F.approx_count_distinct(key, APPROX_RSD) if approx else F.count(key)
    return (
        lost.select(key, F.explode("_groups").alias("_g"))
        .select(key, *[F.col("_g")[c].alias(c) for c in by])
        .groupBy(*by)
        .agg(count.alias(out))
    )


def losses_by_source(keyed: DataFrame, keys: DataFrame, key: str = "payment_account_id",
                     out: str = "lost_accounts", approx: bool = False) -> DataFrame:
    """Distinct lost accounts per node.

    A node whose missing rows all have null keys shows 0, a node without missing
    rows is absent, a null source forms no group, and an account lost on two
    nodes counts on both.
    """
    return losses_by(keyed, keys, ["source"], key, out, approx)


def accounts_by_status(keyed: DataFrame, keys: DataFrame, node: str, key: str = "payment_account_id") -> DataFrame:
    """Distinct accounts per label on one node; labels that do not occur are absent."""
    node_keys = keyed.where(F.col("source") == F.lit(node)).select(key).distinct()
    return (
        mark_delivered(node_keys, keys, key)
        .groupBy("_merge")
        .agg(F.count(key).alias("accounts"))
    )


def status_counts_all_nodes(keyed: DataFrame, keys: DataFrame, key: str = "payment_account_id") -> DataFrame:
    """Distinct accounts and window rows per node and label."""
    per_pair = keyed.where(F.col("source").isNotNull()).groupBy(key, "source").agg(F.count(F.lit(1)).alias("_rows"))
    return (
        mark_delivered(per_pair, keys, key)
        .groupBy("source", "_merge")
        .agg(F.count(key).alias("accounts"), F.sum("_rows").alias("rows"))
    )


def loss_rate_by_source(keyed: DataFrame, keys: DataFrame, key: str = "payment_account_id") -> DataFrame:
    """Logged and lost distinct accounts per node, and their ratio."""
    per_pair = keyed.where(F.col("source").isNotNull()).select(key, "source").distinct()
    marked = mark_delivered(per_pair, keys, key)
    lost = F.when(F.col("_merge") == LEFT_ONLY, F.col(key))
    return (
        marked.groupBy("source")
        .agg(F.count(key).alias("logged_accounts"), F.count(lost).alias("lost_accounts"))
        .withColumn(
            "loss_rate",
            F.when(F.col("logged_accounts") > 0, F.col("lost_accounts") / F.col("logged_accounts")),
        )
    )



def losses_by_client(keyed: DataFrame, keys: DataFrame, clients: DataFrame,
                     key: str = "payment_account_id") -> DataFrame:
    """Logged and lost distinct accounts per client platform and version, and their ratio.

    Every non-null key logged in the window counts once, under the platform and
    version of its latest warehouse row (``clients``, one row per key); keys
    without one fall under null.  A lost share that stands out for one version
    across nodes points at a client release rather than a node.
    """
    logged = keyed.where(F.col(key).isNotNull()).select(key).distinct()
    marked = mark_delivered(logged, keys, key).join(clients, key, "left")
    lost = F.when(F.col("_merge") == LEFT_ONLY, F.col(key))
    return (
        marked.groupBy("platform", "app_version")
        .agg(F.count(key).alias("logged_accounts"), F.count(lost).alias("lost_accounts"))
        .withColumn("loss_rate", F.col("lost_accounts") / F.col("logged_accounts"))
    )

def full_status_by_account(keyed: DataFrame, aligned: DataFrame, key: str = "payment_account_id") -> DataFrame:
    """Every account of either side, labelled both / left_only / right_only, with row counts."""
    left = keyed.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("log_rows"))
    right = aligned.where(F.col(key) > 0).groupBy(key).agg(F.count(F.lit(1)).alias("warehouse_rows"))
    both = left.join(right, key, "full")
    status = (
        F.when(F.col("log_rows").isNotNull() & F.col("warehouse_rows").isNotNull(), F.lit(BOTH))
        .when(F.col("log_rows").isNotNull(), F.lit(LEFT_ONLY))
        .otherwise(F.lit(RIGHT_ONLY))
    )
    return both.select(
        key,
        status.alias("status"),
        F.coalesce("log_rows", F.lit(0)).alias("log_rows"),
        F.coalesce("warehouse_rows", F.lit(0)).alias("warehouse_rows"),
    )


def right_only_accounts(keyed: DataFrame, aligned: DataFrame, key: str = "payment_account_id") -> DataFrame:
    """Delivered accounts that no window row mentions, with their time span and row count."""
    logged = keyed.where(F.col(key) > 0).select(key).distinct()
    per_key = aligned.where(F.col(key) > 0).groupBy(key).agg(
        F.min("datetime").alias("first_datetime"),
        F.max("datetime").alias("last_datetime"),
        F.count(F.lit(1)).alias("rows"),
    )
    return per_key.join(logged, key, "left_anti")



def unlogged_deliveries_by(keyed: DataFrame, aligned: DataFrame, by: list[str],
                           key: str = "payment_account_id") -> DataFrame:
    """Delivered accounts and rows per ``by`` group whose account no window row mentions.

    The mirror of the loss report: deliveries the logs never saw point at a
    logging gap.  Delivered rows are first reduced to one row per (key, group)
    with map-side partial aggregation, so a key holding a large share of the
    rows reaches the anti join as a handful of rows.
    """
    logged = keyed.where(F.col(key) > 0).select(key).distinct()
    per_key = aligned.where(F.col(key) > 0).groupBy(key, *by).agg(F.count(F.lit(1)).alias("_rows"))
    return (
        per_key.join(logged, key, "left_anti")
        .groupBy(*by)
        .agg(F.count(key).alias("unlogged_accounts"), F.sum("_rows").alias("unlogged_rows"))
    )

def cross_node_losses(keyed: DataFrame, keys: DataFrame, key: str = "payment_account_id") -> DataFrame:
    """Accounts lost on two or more nodes, with the sorted node list."""
    per_key = key_sources(keyed.where(F.col("source").isNotNull() & F.col(key).isNotNull()), key)
    lost = missing_events(per_key, keys, key)
    return (
        lost.select(key, F.array_sort("_sources").alias("nodes"))
        .withColumn("node_count", F.size("nodes"))
        .where(F.col("node_count") >= 2)
    )


def lost_accounts_detail(missing: DataFrame, key: str = "payment_account_id") -> DataFrame:
    """One line per lost account: first and last logged time, rows, nodes, devices."""
    return (
        missing.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(
            F.min("timestamp").alias("first_logged"),
            F.max("timestamp").alias("last_logged"),
            F.count(F.lit(1)).alias("log_rows"),
            F.array_sort(F.collect_set("source")).alias("nodes"),
            F.count_distinct("device_id").alias("devices"),
        )
    )


def top_lost_accounts(missing: DataFrame, n: int = 20, key: str = "payment_account_id") -> DataFrame:
    """The ``n`` accounts with most missing rows, ties to the smaller account."""
    per_key = missing.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("missing_rows"))
    top = per_key.orderBy(F.col("missing_rows").desc(), F.col(key).asc()).limit(n)
    return _ranked(top, [F.col("missing_rows").desc(), F.col(key).asc()], [key, "missing_rows"])


def _ranked(top: DataFrame, order, cols) -> DataFrame:
    # ``top`` is already limited to a handful of rows; a global window over it is cheap.
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *cols)


def top_fanout_accounts(keyed: DataFrame, aligned: DataFrame, n: int = 20,
                        key: str = "payment_account_id") -> DataFrame:
    """Delivered accounts whose log rows times delivered rows make the largest share of the merged report.

    Delivered accounts that no window row mentions count with zero log rows.
    """
    left = keyed.where(F.col(key) > 0).groupBy(key).agg(F.count(F.lit(1)).alias("log_rows"))
    right = aligned.where(F.col(key) > 0).groupBy(key).agg(F.count(F.lit(1)).alias("warehouse_rows"))
    fan = (
        right.join(left, key, "left")
        .withColumn("log_rows", F.coalesce("log_rows", F.lit(0)))
        .withColumn("merged_rows", F.col("log_rows") * F.col("warehouse_rows"))
    )
    order = [F.col("merged_rows").desc(), F.col(key).asc()]
    return _ranked(fan.orderBy(*order).limit(n), order, [key, "log_rows", "warehouse_rows", "merged_rows"])


def sample_missing_rows(missing: DataFrame, per_source: int = 20) -> DataFrame:
    """Up to ``per_source`` missing rows of each node, for manual review.

    A per-node top-k on a random tag; Spark computes it with a partial group
    limit before the shuffle, so no node's rows are gathered in one task.
    """
    w = Window.partitionBy("source").orderBy(F.col("_r"))
    return (
        missing.where(F.col("source").isNotNull())
        .withColumn("_r", F.rand(17))
        .withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") <= per_source)
        .drop("_r", "_rn")
    )
