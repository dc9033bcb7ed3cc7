"""Jobs that repair losses instead of only reporting them.

:func:`backfill_lost_installs` turns logged installs that never arrived into
warehouse rows; :func:`recover_accounts` finds the account of warehouse rows
that were stored without one, since such installs count as lost too;
:func:`repair_events` removes copies and puts rows into the partition of their own day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventrecon.functions.messages import field_value, na_to_null, typed_key
from eventrecon.operators import identities as ID
from eventrecon.operators import logs as L
from eventrecon.operators import matching as M
from eventrecon.operators import pairing as P
from eventrecon.sources.tables import stored


def _staged(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` and read it back, so later steps neither repeat its work nor depend on its executors."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# --- lost installs --------------------------------------------------------------

def logged_installs(logs: DataFrame, streams, phrase: str, key: str = "payment_account_id") -> DataFrame:
    """Install checks of any time with their identifiers: numbers typed exactly, missing text as null."""
    rows = L.filter_phrase(L.filter_streams(logs, streams), phrase)
    typed = [typed_key(field_value("message", c)).alias(c) for c in (key, "user_id")]
    text = [na_to_null(field_value("message", c)).alias(c) for c in ("unified_id", "device_id")]
    return rows.select("message_id", "timestamp", "source", *typed, *text)


def backfill_lost_installs(logs: DataFrame, warehouse: DataFrame, streams, phrase: str, event: str, out_dir: str,
                           key: str = "payment_account_id") -> DataFrame:
    """Warehouse rows for the logged installs whose account has no ``event`` row at any time.

    The rows are written to ``out_dir/inserts``, each once however often its
    message was delivered.  Once they are in the warehouse, another run finds
    nothing to add.  Installs without a positive account cannot be inserted;
    they go to ``out_dir/quarantine`` with their message id.

    Only lost installs are staged and made distinct: the anti join on accounts
    comes first and leaves a small part of the log.
    """
    delivered = M.delivered_keys(warehouse.where(F.col("event") == F.lit(event)), key)
    lost = _staged(M.missing_events(logged_installs(logs, streams, phrase, key), delivered, key), f"{out_dir}/lost")
    usable = F.coalesce(F.col(key) > 0, F.lit(False))
    lost.where(~usable).distinct().write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    rows = lost.where(usable).select(
        F.to_date("timestamp").alias("date"), F.col("timestamp").alias("datetime"), F.lit(event).alias("event"),
        key, "user_id", "unified_id", "device_id",
    )
    return _staged(rows.distinct(), f"{out_dir}/inserts")


# --- rows without an account ----------------------------------------------------

LINKING_IDS = ("user_id", "unified_id", "device_id")


def _linking_ids(df: DataFrame, ids: Sequence[str]) -> Column:
    """The usable ids of a row, each marked with its column; numbers below 1 and empty text link nothing."""
    def usable(c: str) -> Column:
        return F.col(c) != "" if isinstance(df.schema[c].dataType, T.StringType) else F.col(c) > 0

    return F.array_compact(F.array(*[F.when(usable(c), F.concat(F.lit(f"{c}="), F.col(c).cast("string"))) for c in ids]))


def _overlaps(groups: DataFrame, links: DataFrame) -> DataFrame:
    """``(_ids, _shared)``: how many accounts each group of ids counts too often when its sets are added up.

    For sets A, B and C that is AB + AC + BC - ABC.  Each combination of ids is
    evaluated once, however many groups hold it, by looking up the accounts of
    its smallest set in the others.  So an id with very many accounts costs a
    lookup for each account of the ids it occurs with, never a pass over its own.
    """
    s = F.transform("_sets", lambda x: x["_id"])
    pairs = F.array(F.slice(s, 1, 2), F.array(s[0], F.try_element_at(s, F.lit(3))), F.slice(s, 2, 2), s)
    pairs = F.when(F.size(s) == 2, F.array(s)).otherwise(pairs)
    wanted = groups.where(F.size("_sets") > 1).select("_ids", F.explode(pairs).alias("_combination"))
    accounts = wanted.select("_combination").distinct().withColumn("_id", F.col("_combination")[0]).join(links, "_id")
    others = accounts.select("_combination", "_account", F.explode(F.slice("_combination", 2, 2)).alias("_id"))
    common = (
        others.join(links, ["_id", "_account"]).groupBy("_combination", "_account").agg(F.count(F.lit(1)).alias("_hits"))
        .where(F.col("_hits") == F.size("_combination") - 1).groupBy("_combination").agg(F.count(F.lit(1)).alias("_n"))
    )
    sign = F.when(F.size("_combination") == 2, 1).otherwise(-1)
    return wanted.join(common, "_combination").groupBy("_ids").agg(F.sum(sign * F.col("_n")).alias("_shared"))


def recover_accounts(warehouse: DataFrame, out_dir: str, key: str = "payment_account_id",
                     ids: Sequence[str] = LINKING_IDS) -> DataFrame:
    """Rows without a valid account, with the account that rows sharing an id point to.

    Returns the rows of ``warehouse`` whose ``key`` is null, zero or negative,
    with ``candidates`` (the number of different positive accounts among all
    rows that share at least one of up to three ``ids`` with them) and ``key`` set to the
    candidate if there is just one, else null.  The whole table with these
    accounts filled in is written to ``out_dir/warehouse``.

    Rows are never joined with rows.  Both sides are first reduced to distinct
    ids: (id, account) links on the valid side with a count and the extreme
    accounts per id, and distinct groups of ids on the other.  An id that a
    third of all rows carry is thus one row of the summary.
    """
    if len(ids) > 3:
        raise ValueError("rows can be linked through at most three ids")
    rows = warehouse.withColumn("_ids", _linking_ids(warehouse, ids))
    valid = F.coalesce(F.col(key) > 0, F.lit(False))
    broken = rows.where(~valid)
    groups = _staged(broken.where(F.size("_ids") > 0).select("_ids").distinct(), f"{out_dir}/id_groups")
    asked = groups.select(F.explode("_ids").alias("_id")).distinct()
    pairs = rows.where(valid).select(F.explode("_ids").alias("_id"), F.col(key).alias("_account")).distinct()
    links = _staged(pairs.join(asked, "_id", "left_semi"), f"{out_dir}/id_accounts")
    per_id = _staged(links.groupBy("_id").agg(F.count(F.lit(1)).alias("_n"), F.min("_account").alias("_low"),
                                              F.max("_account").alias("_high")), f"{out_dir}/id_summaries")
    linked = _staged(
        groups.select("_ids", F.explode("_ids").alias("_id")).join(per_id, "_id").groupBy("_ids").agg(
            F.sum("_n").alias("_total"), F.min("_low").alias("_low"), F.max("_high").alias("_high"),
            F.array_sort(F.collect_list(F.struct("_n", "_id"))).alias("_sets"),
        ), f"{out_dir}/linked_groups")
    several = F.col("_low") < F.col("_high")
    counted = linked.join(_overlaps(linked.where(several), links), "_ids", "left").select(
        "_ids", F.when(several, F.col("_total") - F.coalesce("_shared", F.lit(0))).otherwise(1).alias("candidates"),
        F.when(~several, F.col("_low")).alias("_found"),
    )
    found = _staged(broken.drop("candidates").join(_staged(counted, f"{out_dir}/candidates"), "_ids", "left").drop("_ids")
                    .fillna({"candidates": 0}), f"{out_dir}/recovered")
    filled = found.withColumn(key, F.coalesce("_found", key)).select(warehouse.columns)
    warehouse.where(valid).unionByName(filled).write.mode("overwrite").parquet(f"{out_dir}/warehouse")
    return found.withColumn(key, F.col("_found")).select(*warehouse.columns, "candidates")


# --- copies and misplaced rows --------------------------------------------------

def repair_events(warehouse: DataFrame, out_dir: str) -> DataFrame:
    """The warehouse table with each event once, under the UTC date of its ``datetime``.

    Rows that differ at most in ``date`` and ``inserted_at`` are one event; the
    earliest ``inserted_at`` stays.  The table is written to ``out_dir/warehouse``, a new
    folder, partitioned by date.  The rows of a date are spread over as many files
    as their size asks for.  Run on its own result, the job changes nothing.
    """
    same = [c for c in warehouse.columns if c not in ("date", "inserted_at")]
    once = warehouse.groupBy(*same).agg(F.min("inserted_at").alias("inserted_at")).withColumn("date", F.to_date("datetime"))
    once = once.select(warehouse.columns)
    path = f"{out_dir}/warehouse"
    once.hint("rebalance", F.col("date")).write.partitionBy("date").parquet(path)
    return warehouse.sparkSession.read.schema(once.schema).parquet(path).select(warehouse.columns)


# --- installs and deliveries one to one -----------------------------------------

def pair_installs(logs: DataFrame, warehouse: DataFrame, streams, phrase: str, event: str, out_dir: str,
                  key: str = "payment_account_id") -> DataFrame:
    """Each logged install with the delivery that is its own, if there is one.

    Writes installs and lost installs per node to ``out_dir/nodes``; the rules are
    those of :func:`eventrecon.operators.pairing.pair_with_deliveries`.
    """
    installs = L.with_key(L.filter_phrase(L.filter_streams(logs, streams), phrase), key)
    deliveries = warehouse.where(F.col("event") == F.lit(event))
    paired = stored(P.pair_with_deliveries(installs, deliveries, f"{out_dir}/steps", key), f"{out_dir}/installs")
    paired.groupBy("source").agg(F.count(F.lit(1)).alias("installs"), F.count_if(F.col("delivered_at").isNull()).alias("lost_installs")
                                 ).write.parquet(f"{out_dir}/nodes")
    return paired


# --- identities -----------------------------------------------------------------

ID_TYPES = {"payment_account_id": "account", "user_id": "user", "unified_id": "unified", "device_id": "device"}


def _typed_ids(df: DataFrame) -> Column:
    """The valid ids of a row as ``type:id``; numbers below 1 and words for missing text are none."""
    def valid(c: str) -> Column:
        return na_to_null(c) if isinstance(df.schema[c].dataType, T.StringType) else F.when(F.col(c) > 0, F.col(c)).cast("string")

    return F.array_compact(F.array(*[F.concat(F.lit(f"{name}:"), valid(c)) for c, name in ID_TYPES.items()]))


def install_identities(logs: DataFrame, warehouse: DataFrame, streams, phrase: str, event: str, out_dir: str) -> DataFrame:
    """``(id_type, id, identity, logged, delivered)`` for every valid id of logged installs and warehouse rows.

    An install that arrived under another id is not lost: ``delivered`` is true for
    all ids of an identity if one of its rows is an ``event`` in the warehouse, and
    ``logged`` if one is a logged install.  Identities that were logged on a node but never
    delivered are written to ``out_dir/undelivered``.
    """
    installs = logged_installs(logs, streams, phrase)
    no, yes = F.lit(False), F.lit(True)
    records = installs.select(_typed_ids(installs).alias("ids"), "source", yes.alias("logged"), no.alias("delivered")).unionByName(
        warehouse.select(_typed_ids(warehouse).alias("ids"), F.lit(None).cast("string").alias("source"), no.alias("logged"),
                         (F.col("event") == F.lit(event)).alias("delivered")))
    records = stored(records.where(F.size("ids") > 0).distinct(), f"{out_dir}/records")
    found = stored(ID.resolve_identities(records.drop("source"), f"{out_dir}/steps"), f"{out_dir}/ids")
    nodes = records.where("logged").select("source", F.col("ids")[0].alias("id")).distinct()
    nodes.join(found.where("not delivered"), "id").select("source", "identity").distinct().write.parquet(f"{out_dir}/undelivered")
    parts = F.split("id", ":", 2)
    return found.select(parts[0].alias("id_type"), parts[1].alias("id"), "identity", "logged", "delivered")
