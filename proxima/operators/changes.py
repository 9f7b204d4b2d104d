"""Applying the change feed to the point store.

Every point has a stream of events: its valid store versions (at
``ingested_at``) and its valid changes (at ``changed_at``). Events are ordered
by ``(time, versions before changes, change_id)``; the last one decides the
point's state (a delete removes it, anything else sets its vector). Because the
rule only compares event keys, applying changes is commutative and idempotent:
the order of rows and batches in the feed does not matter, and re-applying a
batch changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from proxima.functions.vectors import dist_sq, has_null_coordinate
from proxima.operators.sizing import broadcast_if_small
from proxima.session import cut_lineage

#: Start of the change feed's batch clock; batch b covers [start + 6h*b, start + 6h*(b+1)).
BATCH_EPOCH = dt.datetime(2025, 3, 31, 0, 0, 0)
#: Length of one delivery batch, in hours.
BATCH_HOURS = 6

KIND_VERSION, KIND_CHANGE = 0, 1


def normalise_changes(changes: DataFrame, collections: DataFrame) -> DataFrame:
    """Add ``op_n`` (trimmed, lower case), ``dim`` and ``reason`` (null when the
    change can be applied; deletes of unknown ids are flagged separately)."""
    dims = broadcast_if_small(collections.select(F.col("name").alias("_cname"), F.col("dim")))
    c = changes.withColumn("op_n", F.lower(F.trim("op")))
    c = c.join(dims, c["collection"] == dims["_cname"], "left")
    is_upsert = F.col("op_n") == "upsert"
    reason = (
        F.when(~F.col("op_n").isin("upsert", "delete") | F.col("op_n").isNull(), F.lit("bad_op"))
        .when(F.col("_cname").isNull(), F.lit("unknown_collection"))
        .when(is_upsert & F.col("vec").isNull(), F.lit("null_vector"))
        .when(is_upsert & has_null_coordinate("vec"), F.lit("null_coordinate"))
        .when(is_upsert & (F.size("vec") != F.col("dim")), F.lit("wrong_length"))
    )
    return c.withColumn("reason", reason).drop("_cname")


def valid_changes(changes: DataFrame, collections: DataFrame) -> DataFrame:
    """Changes that take part in the event order: upserts with a vector of the
    collection's dim and no null coordinate, and every delete."""
    n = normalise_changes(changes, collections)
    ok = (F.col("op_n") == "delete") | ((F.col("op_n") == "upsert") & F.col("reason").isNull())
    return n.where(ok)


def change_events(changes: DataFrame, collections: DataFrame, *kept: str) -> DataFrame:
    """Valid changes as events, with the columns ``kept`` of the feed."""
    v = valid_changes(changes, collections)
    return v.select(
        *kept,
        "point_id",
        F.col("changed_at").alias("time"),
        F.lit(KIND_CHANGE).alias("kind"),
        F.col("change_id"),
        F.col("op_n").alias("op"),
        "collection",
        F.when(F.col("op_n") == "upsert", F.col("vec")).alias("vec"),
    )


def version_events(versions: DataFrame) -> DataFrame:
    """Store versions (``point_id, collection, vec, ingested_at``) as events."""
    return versions.select(
        "point_id",
        F.col("ingested_at").alias("time"),
        F.lit(KIND_VERSION).alias("kind"),
        F.lit(None).cast("bigint").alias("change_id"),
        F.lit("version").alias("op"),
        "collection",
        "vec",
    )


def _event_key():
    return F.struct("time", "kind", F.coalesce("change_id", F.lit(-(2**63))).alias("cid"))


def latest_events(events: DataFrame) -> DataFrame:
    """The deciding (last) event of every point, one aggregation keyed by point_id."""
    g = events.groupBy("point_id").agg(
        F.max_by(F.struct("op", "collection", "vec", "time"), _event_key()).alias("_e")
    )
    return g.select("point_id", "_e.op", "_e.collection", "_e.vec", "_e.time")


def apply_changes(current: DataFrame, changes: DataFrame, collections: DataFrame) -> DataFrame:
    """State of every point after the whole feed: ``point_id, collection, vec, updated_at``."""
    events = version_events(current).unionByName(change_events(changes, collections))
    last = latest_events(events)
    return last.where(F.col("op") != "delete").select(
        "point_id", "collection", "vec", F.col("time").alias("updated_at")
    )


def store_states(current: DataFrame, changes: DataFrame, collections: DataFrame) -> DataFrame:
    """Every state that a point has between two batches of the feed: ``point_id,
    collection, vec``, ``since`` (the batch that brought it, null for a stored version) and
    ``until`` (the batch that ended it, null if none did).

    A point's state after a batch is its newest event so far, so an event that a newer one
    preceded never becomes a state. Events of a batch are reduced to one per point before
    they are ordered, so a point has at most one row per batch."""
    events = version_events(current).withColumn("since", F.lit(None).cast("int")).unionByName(
        change_events(changes.withColumn("since", F.col("batch_no")), collections, "since"))
    newest = events.groupBy("point_id", "since").agg(F.max(F.struct(_event_key().alias("key"), "op", "collection", "vec")).alias("_e"))
    by_batch = Window.partitionBy("point_id").orderBy("since")
    states = newest.withColumn("_newest", F.max("_e").over(by_batch)).where("_e = _newest")
    states = states.withColumn("until", F.lead("since").over(by_batch)).where("_e.op != 'delete'")
    return states.select("point_id", "_e.collection", "_e.vec", "since", "until")


def undone_batch(current: DataFrame, changes: DataFrame, collections: DataFrame, batch_no: int) -> DataFrame:
    """What taking back one batch alters: ``point_id, effect, collection, vec, updated_at``.

    ``effect`` is ``removed``, ``restored`` or ``changed``; the other columns hold the point
    without the batch, but a removed point keeps its collection and has no vector. Only
    points that the batch touches are looked at."""
    undone = F.col("batch_no") == batch_no
    touched = broadcast_if_small(changes.where(undone).select("point_id").distinct())
    stored = current.join(touched, "point_id", "left_semi")
    feed = changes.join(touched, "point_id", "left_semi")
    with_batch, without = (apply_changes(stored, x, collections) for x in (feed, feed.where(~undone)))
    b, a = with_batch.alias("b"), without.alias("a")
    both = b.join(a, F.col("b.point_id") == F.col("a.point_id"), "full_outer")
    state = lambda side: F.struct(*(F.col(f"{side}.{c}") for c in ("collection", "vec", "updated_at")))
    gone, new = F.col("a.point_id").isNull(), F.col("b.point_id").isNull()
    return both.where(gone | new | (state("a") != state("b"))).select(
        F.coalesce("a.point_id", "b.point_id").alias("point_id"),
        F.when(gone, "removed").when(new, "restored").otherwise("changed").alias("effect"),
        F.coalesce("a.collection", "b.collection").alias("collection"), "a.vec", "a.updated_at")


def change_rejects(changes: DataFrame, points: DataFrame, collections: DataFrame) -> DataFrame:
    """Changes that cannot be applied, and deletes of ids that exist nowhere."""
    n = normalise_changes(changes, collections)
    known = points.select("point_id").unionByName(
        n.where((F.col("op_n") == "upsert") & F.col("reason").isNull()).select("point_id")
    ).distinct()
    deletes = n.where((F.col("op_n") == "delete") & F.col("reason").isNull())
    unknown = deletes.join(known, "point_id", "left_anti").withColumn("reason", F.lit("unknown_id"))
    bad = n.where(F.col("reason").isNotNull())
    cols = ["change_id", "point_id", "op", "reason"]
    return bad.select(*cols).unionByName(unknown.select(*cols))


def expected_batch(changed_at) -> F.Column:
    """Number of whole batch periods between the batch epoch and ``changed_at``."""
    epoch = BATCH_EPOCH.strftime("%Y-%m-%d %H:%M:%S")
    micros = F.expr(f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ'{epoch}', {changed_at})")
    return F.floor(micros / F.lit(BATCH_HOURS * 3600 * 1_000_000)).cast("int")


def late_changes(changes: DataFrame) -> DataFrame:
    """Changes delivered in a later batch than their change time implies."""
    c = changes.withColumn("expected_batch", expected_batch("changed_at"))
    return c.where(F.col("batch_no") > F.col("expected_batch")).select(
        "change_id", "point_id", "changed_at", "batch_no", "expected_batch",
        (F.col("batch_no") - F.col("expected_batch")).cast("int").alias("delay"),
    )


def change_batch_summary(changes: DataFrame, points: DataFrame, collections: DataFrame) -> DataFrame:
    """Per delivered batch: changes, upserts, deletes, rejects, late changes, time range."""
    rej = change_rejects(changes, points, collections).select("change_id").distinct().withColumn("_rej", F.lit(1))
    c = changes.withColumn("op_n", F.lower(F.trim("op"))).withColumn("_exp", expected_batch("changed_at"))
    c = c.join(rej, "change_id", "left")
    return c.groupBy("batch_no").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_changes"),
        F.sum((F.col("op_n") == "upsert").cast("int")).cast("bigint").alias("n_upserts"),
        F.sum((F.col("op_n") == "delete").cast("int")).cast("bigint").alias("n_deletes"),
        F.sum(F.coalesce("_rej", F.lit(0))).cast("bigint").alias("n_rejected"),
        F.sum((F.col("batch_no") > F.col("_exp")).cast("int")).cast("bigint").alias("n_late"),
        F.min("changed_at").alias("min_changed_at"),
        F.max("changed_at").alias("max_changed_at"),
    )


def store_diff(before: DataFrame, after: DataFrame) -> DataFrame:
    """Per collection: points before and after, added, removed, changed and unchanged."""
    b = before.select("point_id", F.col("collection").alias("_cb"), F.col("vec").alias("_vb"))
    a = after.select("point_id", F.col("collection").alias("_ca"), F.col("vec").alias("_va"))
    j = b.join(a, "point_id", "full_outer")
    has_b, has_a = F.col("_cb").isNotNull(), F.col("_ca").isNotNull()
    same = has_a & has_b & (F.col("_ca") == F.col("_cb")) & (F.col("_va") == F.col("_vb"))
    j = j.withColumn("collection", F.coalesce("_ca", "_cb"))

    def n(cond):
        return F.sum(cond.cast("int")).cast("bigint")

    return j.groupBy("collection").agg(
        n(has_b).alias("n_before"),
        n(has_a).alias("n_after"),
        n(has_a & ~has_b).alias("n_added"),
        n(has_b & ~has_a).alias("n_removed"),
        n(has_a & has_b & ~same).alias("n_changed"),
        n(same).alias("n_unchanged"),
    )


def point_history(versions: DataFrame, changes: DataFrame, collections: DataFrame, ranges: int | None = None) -> DataFrame:
    """Validity intervals of every version and upsert; deletes end intervals.

    ``versions`` are the distinct valid store versions. The events are cut into ``ranges``
    (default: the session's shuffle partitions) by point and time, so a point with very
    many events is ordered in several tasks. Only points that lie in several ranges need
    values from other ranges: how many rows come before, and which event comes next."""
    ranges = ranges or int(versions.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = ["time", "kind", "_change"]
    events = version_events(versions).unionByName(change_events(changes, collections)).withColumn(
        "_change", F.coalesce("change_id", F.lit(-(2**63))))
    placed = cut_lineage(
        events.repartitionByRange(ranges, "point_id", *order).withColumn("_range", F.spark_partition_id()))
    # A divided point is the first or the last of each of its ranges: at most one per range.
    ends = placed.groupBy("_range").agg(F.array_distinct(F.array(F.min("point_id"), F.max("point_id"))).alias("_ends"))
    divided = ends.select(F.explode("_ends").alias("point_id")).groupBy("point_id").count().where("count > 1").select("point_id")
    makes_row = F.col("op") != "delete"
    parts = placed.join(F.broadcast(divided), "point_id").groupBy("point_id", "_range").agg(
        F.count_if(makes_row).alias("_n"), F.min(F.struct(*order, "op")).alias("_first"))
    by_range = Window.partitionBy("point_id").orderBy("_range")
    parts = parts.select(
        "point_id", "_range", F.sum("_n").over(by_range.rowsBetween(Window.unboundedPreceding, -1)).alias("_before"),
        F.lead("_first").over(by_range).alias("_later"))

    inside = Window.partitionBy("point_id", "_range").orderBy(*order)
    numbered = placed.withColumns({
        "_next": F.lead(F.struct("time", "op")).over(inside),
        "_no": F.count_if(makes_row).over(inside.rowsBetween(Window.unboundedPreceding, 0))})
    rows = numbered.where(makes_row).join(F.broadcast(parts), ["point_id", "_range"], "left")
    next_op = F.coalesce("_next.op", "_later.op")
    return rows.select(
        "point_id",
        (F.col("_no") + F.coalesce("_before", F.lit(0))).cast("int").alias("seq"),
        "vec",
        F.col("time").alias("valid_from"),
        F.coalesce("_next.time", "_later.time").alias("valid_to"),
        F.when(next_op == "delete", F.lit("delete")).when(next_op.isNotNull(), F.lit("update")).alias("ended_by"),
    )


def points_as_of(versions: DataFrame, changes: DataFrame, collections: DataFrame, instant: dt.datetime) -> DataFrame:
    """The state of every point at ``instant``: its last event until then, unless that
    is a delete. ``versions`` are the distinct valid store versions."""
    t = F.lit(instant.isoformat(sep=" ")).cast("timestamp_ntz")
    events = version_events(versions).unionByName(change_events(changes, collections)).where(F.col("time") <= t)
    last = latest_events(events).where(F.col("op") != "delete")
    return last.select("point_id", "vec", F.col("time").alias("valid_from"))


def change_vector_shift(current: DataFrame, changes: DataFrame, collections: DataFrame) -> DataFrame:
    """How far each valid upsert moves an existing point from its stored vector."""
    up = valid_changes(changes, collections).where(F.col("op_n") == "upsert").select(
        "change_id", "point_id", "collection", F.col("vec").alias("_new")
    )
    cur = current.select("point_id", "collection", F.col("vec").alias("_old"))
    j = up.join(cur, ["point_id", "collection"])
    d = dist_sq("_old", "_new")
    return j.select(
        "change_id", "point_id", "collection", d.alias("dist_sq"), F.sqrt(d.cast("double")).alias("distance"),
        (d == 0).alias("same_vec"),
    )
