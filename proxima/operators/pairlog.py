"""How lists of closest pairs change from batch to batch of a change feed.

All batches are searched at once. Points that keep one state throughout give each
collection pairs that exist after every batch, so the last of their closest pairs bounds
how far apart a listed pair can ever be. Only pairs within that distance and with a state
that comes or goes are then searched for, however many batches there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from proxima.operators.pairsearch import closest_pairs, pairs_of_changed_within
from proxima.operators.sizing import broadcast_if_small
from proxima.session import cut_lineage

#: Stands for the time before the first batch.
_START = -(2**31)


def _existing(pairs: DataFrame, instants: DataFrame) -> DataFrame:
    """Each row once for every instant at which it exists."""
    here = (F.col("instant") >= F.coalesce("since", F.lit(_START))) & (F.col("until").isNull() | (F.col("instant") < F.col("until")))
    return pairs.join(broadcast_if_small(instants), here).drop("since", "until", "instant")


def closest_pairs_log(states: DataFrame, batches: DataFrame, collections: DataFrame) -> DataFrame:
    """Pairs that enter or leave the list of closest pairs, or stay with another distance:
    ``batch_no, collection, id_a, id_b, dist_sq_before, dist_sq_after``.

    ``states`` are those of :func:`proxima.operators.changes.store_states`, ``batches``
    holds ``batch_no``, and ``collections`` the length ``top_k`` of each list. A pair that
    is not in a list has a null distance there."""
    ks = broadcast_if_small(collections.select(F.col("name").alias("collection"), "top_k"))
    states = cut_lineage(states.join(ks, "collection").withColumn("state", F.monotonically_increasing_id()))
    lasting = F.col("since").isNull() & F.col("until").isNull()
    numbers = cut_lineage(batches.select("batch_no").distinct().withColumn("at", F.row_number().over(Window.orderBy("batch_no"))))
    first = states.sparkSession.createDataFrame([(0, _START)], "at int, instant int")
    instants = cut_lineage(numbers.select("at", F.col("batch_no").alias("instant")).union(first))

    always = cut_lineage(closest_pairs(states.where(lasting), "top_k", ["collection"], id_col="point_id"))
    full = always.join(ks, "collection").where("rank = top_k").select("collection", F.col("dist_sq").alias("reach"))
    full = broadcast_if_small(full)

    found = pairs_of_changed_within(states.join(full, "collection").withColumn("passing", ~lasting), "passing", "reach", ["collection"], id_col="state")
    for end in ("a", "b"):
        state = states.select(F.col("state").alias(f"id_{end}"), *(F.col(c).alias(f"{c}_{end}") for c in ("point_id", "since", "until")))
        found = found.join(state, f"id_{end}")
    passing = found.where("point_id_a != point_id_b").select(
        "collection", F.least("point_id_a", "point_id_b").alias("id_a"), F.greatest("point_id_a", "point_id_b").alias("id_b"), "dist_sq",
        F.greatest("since_a", "since_b").alias("since"), F.least("until_a", "until_b").alias("until"))
    none = F.lit(None).cast("int")
    lasting_pairs = always.join(full, "collection", "left_semi").select("collection", "id_a", "id_b", "dist_sq", none.alias("since"), none.alias("until"))
    by_list = Window.partitionBy("collection", "at").orderBy("dist_sq", "id_a", "id_b")
    ranked = _existing(lasting_pairs.union(passing), instants).withColumn("rank", F.row_number().over(by_list))
    lists = ranked.join(ks, "collection").where("rank <= top_k").select("collection", "at", "id_a", "id_b", "dist_sq")

    # Collections with too few lasting pairs have no bound; their stores are searched one by one.
    open_ended = _existing(states.join(full, "collection", "left_anti").select("collection", "point_id", "vec", "top_k", "since", "until"), instants)
    searched = closest_pairs(open_ended, "top_k", ["collection", "at"], id_col="point_id")
    lists = cut_lineage(lists.union(searched.select(*lists.columns)))

    before = lists.withColumn("at", F.col("at") + 1).withColumnRenamed("dist_sq", "dist_sq_before")
    after = lists.where("at > 0").withColumnRenamed("dist_sq", "dist_sq_after")
    changed = before.join(after, ["collection", "at", "id_a", "id_b"], "full_outer").where(~F.col("dist_sq_before").eqNullSafe(F.col("dist_sq_after")))
    return changed.join(broadcast_if_small(numbers), "at").select("batch_no", "collection", "id_a", "id_b", "dist_sq_before", "dist_sq_after")
