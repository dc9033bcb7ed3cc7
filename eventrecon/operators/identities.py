"""Identities: groups of ids that records link, directly or through other records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventrecon.sources.tables import stored


def _hang_on_least(pairs: DataFrame, path: str) -> DataFrame:
    """``(id, near, least)``: each pair with the least of ``id`` and all that it is paired with.

    The least ids are stored first.  Read back, they have no partitioning that the
    join could reuse, so it shuffles both sides and can split an id with very many pairs.
    """
    least = stored(pairs.groupBy("id").agg(F.least("id", F.min("near")).alias("least")), path)
    return pairs.join(least, "id")


def linked_groups(links: DataFrame, out_dir: str) -> DataFrame:
    """``(id, identity)`` for each id in ``links(id, near)`` but the least of its group, which is the ``identity``.

    Links have no direction; those with a null end or of an id with itself are
    ignored.  In turn, the greater and the smaller neighbours of each id are
    linked to the least one instead, until every group is a star.  The number of
    turns grows with the logarithm of the longest chain.  Each turn is stored in
    ``out_dir``, a new folder.
    """
    links = links.where("id <> near").select(F.greatest("id", "near").alias("id"), F.least("id", "near").alias("near")).distinct()
    links, before, turn = stored(links, f"{out_dir}/links"), None, 0
    while True:
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("id", "near").cast("decimal(38,0)"))).first()
        if state == before:
            return links.withColumnRenamed("near", "identity")
        before, turn = state, turn + 1
        either_way = links.unionByName(links.select(F.col("near").alias("id"), F.col("id").alias("near")))
        greater = _hang_on_least(either_way, f"{out_dir}/least_of_all_{turn}").where("near > id")
        lowered = stored(greater.select(F.col("near").alias("id"), F.col("least").alias("near")).distinct(), f"{out_dir}/lowered_{turn}")
        smaller = _hang_on_least(lowered, f"{out_dir}/least_below_{turn}")
        # The id itself and its other neighbours now hang on the least one.
        moved = smaller.select(F.explode(F.array("id", "near")).alias("id"), F.col("least").alias("near"))
        links = stored(moved.where("id <> near").distinct(), f"{out_dir}/links_{turn}")


def resolve_identities(records: DataFrame, out_dir: str) -> DataFrame:
    """``(id, identity, *flags)`` for each id of ``records``.

    ``records`` hold ``ids``, an array of text, and boolean columns.  All ids of a
    record belong to one identity, named after its least id.  A flag is true if it
    is for any record of the identity.  Records without ids add nothing.
    """
    flags = [c for c in records.columns if c != "ids"]

    def any_of(df: DataFrame, by: str) -> DataFrame:
        return df.groupBy(by).agg(*[F.coalesce(F.bool_or(c), F.lit(False)).alias(c) for c in flags])

    links = records.select(F.try_element_at("ids", F.lit(1)).alias("id"), F.explode("ids").alias("near"))
    groups = linked_groups(links, f"{out_dir}/groups")
    single = any_of(records.select(F.explode("ids").alias("id"), *flags), "id")
    members = stored(single.join(groups, "id", "left").withColumn("identity", F.coalesce("identity", "id")), f"{out_dir}/members")
    return members.select("id", "identity").join(stored(any_of(members, "identity"), f"{out_dir}/identities"), "identity").select(
        "id", "identity", *flags)
