"""Lists of closest pairs that are kept up to date as points change.

A list holds the first pairs of a collection by ``(dist_sq, id_a, id_b)``, more than
are wanted, so that it can lose some. When points change, the pairs of unchanged points
stay in order: the list still holds all of them up to its former last pair. Only pairs
with a changed point are searched for, and the two are merged. A collection is searched
as a whole only when too few of its pairs are left to be sure of the next ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from proxima.operators.pairsearch import closest_pairs_of_changed
from proxima.operators.sizing import broadcast_if_small
from proxima.session import cut_lineage

#: Pairs that a list holds for each one wanted.
RESERVE = 4

_PAIR = T.StructType([T.StructField(n, T.LongType()) for n in ("dist_sq", "id_a", "id_b")])
#: ``whole`` tells that the list holds every pair of its collection.
LIST_SCHEMA = T.StructType([
    T.StructField("collection", T.StringType()),
    T.StructField("top_k", T.IntegerType()),
    T.StructField("whole", T.BooleanType()),
    T.StructField("pairs", T.ArrayType(_PAIR)),
])


def _sorted_lists(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("collection").agg(
        F.sort_array(F.collect_list(F.struct("dist_sq", "id_a", "id_b"))).alias("_found"))


def update_lists(lists: DataFrame, points: DataFrame, collections: DataFrame) -> DataFrame:
    """The lists of all ``collections`` (``name``, ``top_k``) after a change.

    ``lists`` are those from before it; a collection without one had no points.
    ``points`` holds all points as they are now (``collection, id, vec``) with the flag
    ``changed`` for those that are new, have another vector or came from another
    collection. Points that are gone are simply missing. ``points`` is read several
    times, so it should be written or cheap."""
    known = collections.select(F.col("name").alias("collection"), F.col("top_k").cast("int").alias("top_k"))
    known = known.withColumn("_most", F.col("top_k") * RESERVE)
    # Pairs beyond the last one of a list that is not whole are dropped below.
    wanted = known.select("collection", "_most").join(lists.where("NOT whole").select(
        "collection", F.get("pairs", F.size("pairs") - 1)["dist_sq"].alias("_within")), "collection", "left")
    found = closest_pairs_of_changed(points.join(broadcast_if_small(wanted), "collection"), "changed", "_most", ["collection"], "_within")

    same = points.where("NOT changed").select("collection", "id")
    kept = lists.select("collection", F.explode("pairs").alias("_p")).select("collection", "_p.*")
    for end in ("id_a", "id_b"):
        kept = kept.join(same.withColumnRenamed("id", end), ["collection", end])
    merged = _sorted_lists(kept.select("collection", "dist_sq", "id_a", "id_b").union(
        found.select("collection", "dist_sq", "id_a", "id_b")))

    before = lists.select("collection", F.col("whole").alias("_whole"), F.get("pairs", F.size("pairs") - 1).alias("_last"))
    none = F.array().cast(T.ArrayType(_PAIR))
    now = known.join(before, "collection", "left").join(merged, "collection", "left").withColumns({
        "_whole": F.coalesce("_whole", F.lit(True)), "_found": F.coalesce("_found", none)})
    certain = F.when(F.col("_whole"), F.col("_found")).otherwise(F.filter("_found", lambda p: p <= F.col("_last")))
    updated = cut_lineage(now.select(
        "collection", "top_k", "_most", (F.col("_whole") & (F.size("_found") < F.col("_most"))).alias("whole"),
        F.slice(certain, F.lit(1), F.col("_most")).alias("pairs")))

    short = ~F.col("whole") & (F.size("pairs") < F.col("top_k"))
    again = updated.where(short).select("collection", "top_k", "_most")
    if not again.isEmpty():
        all_changed = points.join(broadcast_if_small(again), "collection").withColumn("changed", F.lit(True))
        searched = again.join(_sorted_lists(closest_pairs_of_changed(all_changed, "changed", "_most", ["collection"])), "collection", "left")
        updated = updated.where(~short).unionByName(searched.select(
            "collection", "top_k", "_most", (F.size(F.coalesce("_found", none)) < F.col("_most")).alias("whole"),
            F.coalesce("_found", none).alias("pairs")))
    return updated.select(*LIST_SCHEMA.names)


def listed_pairs(lists: DataFrame) -> DataFrame:
    """The ``top_k`` closest pairs of every list, one row each."""
    ranked = lists.select("collection", F.posexplode(F.slice("pairs", F.lit(1), F.col("top_k"))).alias("_at", "_p"))
    return ranked.select("collection", (F.col("_at") + 1).alias("rank"), "_p.id_a", "_p.id_b", "_p.dist_sq",
                         F.sqrt(F.col("_p.dist_sq").cast("double")).alias("distance"))
