"""Jobs over the change feed: applying it, quarantining it, monitoring it and
querying the store's history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from proxima.operators import changes, pairlog, pairsearch, snapshots, store
from proxima.plans.store import CURRENT_POINTS_SQL, ANNOTATED_VERSIONS_SQL, sq_sql, with_top_k
from proxima.session import shared_dir
from proxima.sources.tables import Tables, publish

#: Instant of the point-in-time view.
AS_OF_INSTANT = dt.datetime(2025, 4, 3, 0, 0, 0)
#: Batch that is taken back unless another one is given.
FAULTY_BATCH = 10


def _current(t: Tables) -> DataFrame:
    return store.current_points(t.points, t.collections)


def apply_point_changes(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """The point store after the whole change feed is merged in.

    Writes the resulting point table (``out_dir/points``) and the quarantined
    change rows with their reason (``out_dir/rejects``) to ``out_dir``, a new
    folder (by default under the shared checkpoint directory), and returns the
    point table."""
    t = Tables(spark, base)
    target = out_dir or shared_dir(spark, "apply-changes")
    merged = changes.apply_changes(_current(t), t.point_changes, t.collections)
    rejects = changes.change_rejects(t.point_changes, t.points, t.collections)
    return publish({"points": merged, "rejects": rejects}, target)["points"]


def change_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Change rows that cannot be applied, with the reason."""
    t = Tables(spark, base)
    return changes.change_rejects(t.point_changes, t.points, t.collections)


def late_change_report(spark: SparkSession, base: str) -> DataFrame:
    """Changes delivered later than their change time implies."""
    return changes.late_changes(Tables(spark, base).point_changes)


def change_batch_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per-batch monitoring counts of the change feed."""
    t = Tables(spark, base)
    return changes.change_batch_summary(t.point_changes, t.points, t.collections)


def store_diff_after_changes(spark: SparkSession, base: str) -> DataFrame:
    """How each collection changes when the feed is applied."""
    t = Tables(spark, base)
    cur = _current(t)
    return changes.store_diff(cur, changes.apply_changes(cur, t.point_changes, t.collections))


def closest_pairs_after_changes(spark: SparkSession, base: str) -> DataFrame:
    """Each collection's top_k closest pairs after the feed is applied."""
    t = Tables(spark, base)
    after = changes.apply_changes(_current(t), t.point_changes, t.collections)
    return pairsearch.closest_pairs(with_top_k(after, t.collections), "top_k", ["collection"], id_col="point_id")


def closest_pairs_change_log(spark: SparkSession, base: str) -> DataFrame:
    """For each delivered batch, the pairs that enter or leave a collection's closest
    pairs. Applied in batch order to the pairs of the stored points, the rows give the
    pairs after the whole feed."""
    t = Tables(spark, base)
    current = store.current_points(t.points, t.collections, with_source=False)
    states = changes.store_states(current, t.point_changes, t.collections)
    return pairlog.closest_pairs_log(states, t.point_changes, t.collections)


def undo_change_batch(spark: SparkSession, base: str, batch_no: int = FAULTY_BATCH, out_dir: str | None = None) -> DataFrame:
    """Take one batch back: write the point store without it (``out_dir/points``, a new
    folder, by default under the shared checkpoint directory) and return every point that
    this removes, restores or changes, written beside it as ``effects``."""
    t = Tables(spark, base)
    current = store.current_points(t.points, t.collections, with_source=False)
    corrected = changes.apply_changes(current, t.point_changes.where(F.col("batch_no") != batch_no), t.collections)
    effects = changes.undone_batch(current, t.point_changes, t.collections, batch_no)
    return publish({"points": corrected, "effects": effects}, out_dir or shared_dir(spark, "undo-batch"))["effects"]


def point_store_snapshots(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Keep the store as snapshots in ``folder`` (by default a new one under the shared
    checkpoint directory) and return what each holds. Called again with the same folder,
    it continues after the newest complete snapshot."""
    t = Tables(spark, base)
    folder = folder or shared_dir(spark, "snapshots")
    current = store.current_points(t.points, t.collections, with_source=False)
    snapshots.keep_snapshots(current, t.point_changes, t.collections, folder)
    first = t.point_changes.agg(F.min("batch_no")).first()[0]
    return snapshots.snapshot_summary(spark, folder, first or 0)


def point_history(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Validity intervals of every point version and upsert, written as the
    table ``out_dir/history`` (a new folder, by default under the shared
    checkpoint directory) and returned from there."""
    t = Tables(spark, base)
    target = out_dir or shared_dir(spark, "point-history")
    history = changes.point_history(store.valid_versions(t.points, t.collections), t.point_changes, t.collections)
    return publish({"history": history}, target)["history"]


def points_as_of(spark: SparkSession, base: str, instant: dt.datetime = AS_OF_INSTANT) -> DataFrame:
    """State of every point at the given instant."""
    t = Tables(spark, base)
    return changes.points_as_of(store.valid_versions(t.points, t.collections), t.point_changes, t.collections, instant)


def change_vector_shift(spark: SparkSession, base: str) -> DataFrame:
    """Distance each valid upsert moves an existing point."""
    t = Tables(spark, base)
    return changes.change_vector_shift(_current(t), t.point_changes, t.collections)


NORMALISED_CHANGES_SQL = """
SELECT ch.*, lower(trim(ch.op)) AS op_n, c.dim,
  CASE WHEN lower(trim(ch.op)) NOT IN ('upsert', 'delete') OR ch.op IS NULL THEN 'bad_op'
       WHEN c.name IS NULL THEN 'unknown_collection'
       WHEN lower(trim(ch.op)) = 'upsert' AND ch.vec IS NULL THEN 'null_vector'
       WHEN lower(trim(ch.op)) = 'upsert' AND len(list_filter(ch.vec, lambda x: x IS NULL)) > 0 THEN 'null_coordinate'
       WHEN lower(trim(ch.op)) = 'upsert' AND len(ch.vec) <> c.dim THEN 'wrong_length' END AS reason
FROM point_changes ch LEFT JOIN collections c ON ch.collection = c.name
"""

EVENTS_SQL = f"""
SELECT point_id, ingested_at AS time, 0 AS kind, NULL::BIGINT AS change_id, 'version' AS op, collection, vec
FROM (SELECT DISTINCT point_id, collection, vec, ingested_at FROM ({ANNOTATED_VERSIONS_SQL}) WHERE reason IS NULL)
UNION ALL
SELECT point_id, changed_at, 1, change_id, op_n, collection, CASE WHEN op_n = 'upsert' THEN vec END
FROM ({NORMALISED_CHANGES_SQL})
WHERE op_n = 'delete' OR (op_n = 'upsert' AND reason IS NULL)
"""

APPLY_POINT_CHANGES_SQL = f"""
WITH e AS ({EVENTS_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY point_id ORDER BY time DESC, kind DESC, change_id DESC NULLS LAST) AS rn
      FROM e)
SELECT point_id, collection, vec, time AS updated_at FROM r WHERE rn = 1 AND op <> 'delete'
"""

CHANGE_REJECTS_SQL = f"""
WITH n AS ({NORMALISED_CHANGES_SQL}),
known AS (SELECT point_id FROM points UNION SELECT point_id FROM n WHERE op_n = 'upsert' AND reason IS NULL)
SELECT change_id, point_id, op, reason FROM n WHERE reason IS NOT NULL
UNION ALL
SELECT change_id, point_id, op, 'unknown_id' FROM n
WHERE op_n = 'delete' AND reason IS NULL AND point_id NOT IN (SELECT point_id FROM known)
"""

EXPECTED_BATCH_SQL = "floor(epoch_us(changed_at - TIMESTAMP '2025-03-31 00:00:00') / 21600000000)::INT"

LATE_CHANGE_REPORT_SQL = f"""
SELECT change_id, point_id, changed_at, batch_no, {EXPECTED_BATCH_SQL} AS expected_batch,
       (batch_no - {EXPECTED_BATCH_SQL})::INT AS delay
FROM point_changes WHERE batch_no > {EXPECTED_BATCH_SQL}
"""

CHANGE_BATCH_SUMMARY_SQL = f"""
WITH rj AS (SELECT DISTINCT change_id FROM ({CHANGE_REJECTS_SQL}))
SELECT batch_no, count(*) AS n_changes,
       count(*) FILTER (WHERE lower(trim(op)) = 'upsert') AS n_upserts,
       count(*) FILTER (WHERE lower(trim(op)) = 'delete') AS n_deletes,
       count(*) FILTER (WHERE change_id IN (SELECT change_id FROM rj)) AS n_rejected,
       count(*) FILTER (WHERE batch_no > {EXPECTED_BATCH_SQL}) AS n_late,
       min(changed_at) AS min_changed_at, max(changed_at) AS max_changed_at
FROM point_changes GROUP BY batch_no
"""

STORE_DIFF_AFTER_CHANGES_SQL = f"""
WITH b AS ({CURRENT_POINTS_SQL}), a AS ({APPLY_POINT_CHANGES_SQL}),
j AS (SELECT coalesce(a.collection, b.collection) AS collection, b.point_id IS NOT NULL AS hb,
             a.point_id IS NOT NULL AS ha,
             (a.point_id IS NOT NULL AND b.point_id IS NOT NULL AND a.collection = b.collection AND a.vec = b.vec) AS same
      FROM b FULL OUTER JOIN a ON a.point_id = b.point_id)
SELECT collection, count(*) FILTER (WHERE hb) AS n_before, count(*) FILTER (WHERE ha) AS n_after,
       count(*) FILTER (WHERE ha AND NOT hb) AS n_added, count(*) FILTER (WHERE hb AND NOT ha) AS n_removed,
       count(*) FILTER (WHERE ha AND hb AND NOT same) AS n_changed, count(*) FILTER (WHERE same) AS n_unchanged
FROM j GROUP BY collection
"""

POINT_HISTORY_SQL = f"""
WITH e AS ({EVENTS_SQL}),
o AS (SELECT *, lead(time) OVER w AS next_time, lead(op) OVER w AS next_op FROM e
      WINDOW w AS (PARTITION BY point_id ORDER BY time, kind, change_id NULLS FIRST))
SELECT point_id, (row_number() OVER (PARTITION BY point_id ORDER BY time, kind, change_id NULLS FIRST))::INT AS seq,
       vec, time AS valid_from, next_time AS valid_to,
       CASE WHEN next_op = 'delete' THEN 'delete' WHEN next_op IS NOT NULL THEN 'update' END AS ended_by
FROM o WHERE op <> 'delete'
"""

POINTS_AS_OF_SQL = f"""
SELECT point_id, vec, valid_from FROM ({POINT_HISTORY_SQL})
WHERE valid_from <= TIMESTAMP '2025-04-03 00:00:00' AND (valid_to IS NULL OR valid_to > TIMESTAMP '2025-04-03 00:00:00')
"""

CHANGE_VECTOR_SHIFT_SQL = f"""
WITH n AS ({NORMALISED_CHANGES_SQL}), cur AS ({CURRENT_POINTS_SQL})
SELECT n.change_id, n.point_id, n.collection, {sq_sql('cur.vec', 'n.vec')} AS dist_sq,
       sqrt({sq_sql('cur.vec', 'n.vec')}::DOUBLE) AS distance, {sq_sql('cur.vec', 'n.vec')} = 0 AS same_vec
FROM n JOIN cur ON cur.point_id = n.point_id AND cur.collection = n.collection
WHERE n.op_n = 'upsert' AND n.reason IS NULL
"""

CLOSEST_PAIRS_AFTER_CHANGES_SQL = f"""
WITH a AS ({APPLY_POINT_CHANGES_SQL}),
p AS (SELECT x.collection, x.point_id AS id_a, y.point_id AS id_b, {sq_sql('x.vec', 'y.vec')} AS dist_sq
      FROM a x JOIN a y ON x.collection = y.collection AND x.point_id < y.point_id),
r AS (SELECT *, row_number() OVER (PARTITION BY collection ORDER BY dist_sq, id_a, id_b) AS rank FROM p)
SELECT r.collection, r.rank::INT AS rank, r.id_a, r.id_b, r.dist_sq, sqrt(r.dist_sq::DOUBLE) AS distance
FROM r JOIN collections c ON c.name = r.collection WHERE r.rank <= c.top_k
"""

_ORDERED_EVENTS_SQL = f"""
SELECT e.*, coalesce(ch.batch_no, -1) AS batch_no FROM ({EVENTS_SQL}) e LEFT JOIN point_changes ch USING (change_id)
"""

CLOSEST_PAIRS_CHANGE_LOG_SQL = f"""
WITH e AS MATERIALIZED ({_ORDERED_EVENTS_SQL}),
b AS (SELECT batch_no AS b, row_number() OVER (ORDER BY batch_no) AS pos
      FROM (SELECT -1 AS batch_no UNION SELECT batch_no FROM point_changes)),
s AS MATERIALIZED (SELECT * FROM (
  SELECT pos, b, e.*, row_number() OVER (PARTITION BY pos, point_id ORDER BY time DESC, kind DESC, change_id DESC NULLS LAST) AS rn
  FROM b JOIN e ON e.batch_no <= b.b) WHERE rn = 1 AND op <> 'delete'),
p AS (SELECT x.pos, x.collection, x.point_id AS id_a, y.point_id AS id_b, {sq_sql('x.vec', 'y.vec')} AS dist_sq
      FROM s x JOIN s y ON x.pos = y.pos AND x.collection = y.collection AND x.point_id < y.point_id),
r AS (SELECT *, row_number() OVER (PARTITION BY pos, collection ORDER BY dist_sq, id_a, id_b) AS rank FROM p),
l AS MATERIALIZED (SELECT r.* FROM r JOIN collections c ON c.name = r.collection WHERE rank <= top_k),
d AS (SELECT coalesce(n.pos, o.pos + 1) AS pos, coalesce(n.collection, o.collection) AS collection, coalesce(n.id_a, o.id_a) AS id_a,
             coalesce(n.id_b, o.id_b) AS id_b, o.dist_sq AS dist_sq_before, n.dist_sq AS dist_sq_after
      FROM l n FULL OUTER JOIN l o ON n.pos = o.pos + 1 AND n.collection = o.collection AND n.id_a = o.id_a AND n.id_b = o.id_b)
SELECT b.b AS batch_no, collection, id_a, id_b, dist_sq_before, dist_sq_after
FROM d JOIN b USING (pos) WHERE b.b >= 0 AND dist_sq_before IS DISTINCT FROM dist_sq_after
"""

UNDO_CHANGE_BATCH_SQL = f"""
WITH e AS ({_ORDERED_EVENTS_SQL}),
o AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY point_id ORDER BY time DESC, kind DESC, change_id DESC NULLS LAST) AS rn
      FROM e) WHERE rn = 1 AND op <> 'delete'),
n AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY point_id ORDER BY time DESC, kind DESC, change_id DESC NULLS LAST) AS rn
      FROM e WHERE batch_no <> {FAULTY_BATCH}) WHERE rn = 1 AND op <> 'delete')
SELECT coalesce(n.point_id, o.point_id) AS point_id,
       CASE WHEN n.point_id IS NULL THEN 'removed' WHEN o.point_id IS NULL THEN 'restored' ELSE 'changed' END AS effect,
       coalesce(n.collection, o.collection) AS collection, n.vec, n.time AS updated_at
FROM o FULL OUTER JOIN n ON o.point_id = n.point_id
WHERE n.point_id IS NULL OR o.point_id IS NULL OR (n.collection, n.vec, n.time) <> (o.collection, o.vec, o.time)
"""

POINT_STORE_SNAPSHOTS_SQL = f"""
WITH e AS MATERIALIZED ({_ORDERED_EVENTS_SQL}),
n AS (SELECT batch_no AS b, row_number() OVER (ORDER BY batch_no) AS i, count(*) OVER () AS last FROM (SELECT DISTINCT batch_no FROM point_changes)),
s AS (SELECT b, e.*, row_number() OVER (PARTITION BY b, point_id ORDER BY time DESC, kind DESC, change_id DESC NULLS LAST) AS rn
      FROM n JOIN e ON e.batch_no <= n.b WHERE i % {snapshots.EVERY} = 0 OR i = last)
SELECT b AS batch_no, collection, count(*) AS n_points, sum(list_sum(vec))::BIGINT AS coordinate_sum, max(time) AS last_updated_at
FROM s WHERE rn = 1 AND op <> 'delete' GROUP BY ALL
"""
