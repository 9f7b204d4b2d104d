"""Exact pair search over groups of points, spread over evenly sized tiles.

Instead of a self-join that materialises all pairs as rows, each group is cut into
blocks, and each point is copied into the tiles ``(min(b, j), max(b, j))`` for its
block ``b``. A tile ``(i, j)`` then holds blocks ``i`` and ``j``; every pair of points
of the group lies in exactly one tile, so no deduplication is needed.

The number of blocks is chosen per group from the group's size, so a group that holds
a third of all points is split into proportionally more tiles instead of landing in
one task. Each tile is one ``applyInArrow`` call: the vectors arrive as one flat
Arrow buffer, distances are computed with a NumPy matrix product (exact while
``4 * d * max|x|^2 < 2^53``, otherwise with 64-bit integer differences, raising
on overflow), and only the tile's reduced result (its best k pairs, each
point's best k neighbours, the pairs within the radius, or 64 histogram
counts) is returned. The final step is a small ranked reduction in Spark.

Searches for close pairs in large groups skip tiles that cannot hold one. The blocks are ranges of
the coordinate sum, and ``(sum(a) - sum(b))^2 <= d * dist_sq`` for vectors of length
``d``, so a point only visits blocks whose sums lie as near to its own as the largest
distance still wanted allows. For the k closest pairs that distance comes from a first pass
over each block by itself.

Pair order is always ``(dist_sq, id_a, id_b)`` with ``id_a < id_b``; neighbour
order is ``(dist_sq, neighbor_id)``. A point never pairs with itself, and equal
vectors under different ids pair at distance 0.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from proxima.functions import vectors
from proxima.operators.sizing import BROADCAST_MAX_ROWS, broadcast_if_small
from proxima.session import cut_lineage

#: Target number of points per block; a tile holds at most two blocks.
BLOCK_POINTS = 2048
#: Groups of more blocks than this have enough tiles that finding the ones to skip
#: costs less than it saves. Either way the search returns the same pairs.
SKIPPING_BLOCKS = 16
#: Blocks of changed points up to which these are compared with their whole group.
MARKED_BLOCKS = 4
#: Ranges of the coordinate sum that a group is cut into, at most; larger groups get
#: several blocks a range.
SUM_RANGES = 2048
#: Groups whose ranges (a few KB each) are broadcast.
RANGES_MAX_GROUPS = 10_000
#: Points of small groups that share one Python call, on average.
PACK_POINTS = 100_000
#: Suggested ``small_group_points`` where most groups are tiny (one group per
#: hash bucket, say). Groups of at most that many points are searched by a
#: self-join on the group key, in the JVM: their pairs are few, and thousands of
#: tiny groups would otherwise each pay for a Python call. The join path reads
#: the input a second time, so it is off by default and worth turning on when
#: the input is cheap to read again (a scan or a checkpoint).
SMALL_GROUP_POINTS = 32


def _tile_kernel(mode: str, group_cols: Sequence[str], k: int = 0, max_dist_sq: int = 0, segments: int = 1):
    """Build the per-tile function. It is self-contained (NumPy and PyArrow only)
    so that executors can run it without importing this package."""

    group_cols = list(group_cols)

    def kernel(tbl):
        import numpy as np
        import pyarrow as pa
        import pyarrow.compute as pc

        INT64_MAX = np.iinfo(np.int64).max

        def out_table(columns, n_rows):
            arrays, names = [], []
            for g in group_cols:
                src = tbl.column(g).combine_chunks()
                idx = pa.array(np.zeros(n_rows, dtype=np.int64))
                arrays.append(pc.take(src.slice(0, 1), idx) if n_rows else src.slice(0, 0))
                names.append(g)
            if "_k" in tbl.column_names:
                columns = list(columns) + [("_k", np.full(n_rows, kk, dtype=np.int64))]
            for name, values in columns:
                arrays.append(pa.array(np.asarray(values, dtype=np.int64), type=pa.int64()))
                names.append(name)
            return pa.Table.from_arrays(arrays, names=names)

        n = tbl.num_rows
        kk = int(tbl.column("_k")[0].as_py()) if "_k" in tbl.column_names else k
        ids = tbl.column("_id").to_numpy().astype(np.int64)
        blk = tbl.column("_blk").to_numpy()
        ti = tbl.column("_ti")[0].as_py()
        tj = tbl.column("_tj")[0].as_py()
        vec = tbl.column("_vec").combine_chunks()
        if vec.null_count:
            raise ValueError("pair search: a vector is null")
        lengths = pc.list_value_length(vec).to_numpy(zero_copy_only=False)
        flat = vec.flatten()
        if flat.null_count:
            raise ValueError("pair search: a vector holds a null coordinate")
        d = int(lengths[0]) if n else 0
        if n and (lengths != d).any():
            raise ValueError("pair search: vectors of one group differ in length")
        X = flat.to_numpy(zero_copy_only=False).astype(np.int64).reshape(n, d)

        diag = ti == tj
        if diag:
            order = np.argsort(ids, kind="stable")
            A_ids, A = ids[order], X[order]
            B_ids, B = A_ids, A
        else:
            ma, mb = blk == ti, blk == tj
            oa = np.argsort(ids[ma], kind="stable")
            ob = np.argsort(ids[mb], kind="stable")
            A_ids, A = ids[ma][oa], X[ma][oa]
            B_ids, B = ids[mb][ob], X[mb][ob]

        marked = None
        if "_first" in tbl.column_names:
            first = tbl.column("_first").to_numpy(zero_copy_only=False)
            marked = (first[order],) * 2 if diag else (first[ma][oa], first[mb][ob])

        na, nb = len(A_ids), len(B_ids)
        m = 0
        if na and nb and d:
            m = int(max(np.abs(A).max(), np.abs(B).max()))
        bound = 4 * d * m * m

        def make_sqdist(P, Q):
            """Exact squared distances of P[i0:i1] to all of Q, as int64."""
            nq = len(Q)
            if bound < 2**53:
                Pf, Qf = P.astype(np.float64), Q.astype(np.float64)
                nP, nQ = (Pf * Pf).sum(1), (Qf * Qf).sum(1)

                Pf *= -2.0

                def f(i0, i1):
                    D = Pf[i0:i1] @ Qf.T
                    D += nP[i0:i1, None]
                    D += nQ[None, :]
                    return D if mode in ("pairs", "radius", "between", "visits") else D.astype(np.int64)

                return f

            def g(i0, i1):
                out = np.empty((i1 - i0, nq), dtype=np.int64)
                step = max(1, (1 << 22) // max(1, nq * max(d, 1)))
                for r0 in range(i0, i1, step):
                    r1 = min(i1, r0 + step)
                    diff = P[r0:r1, None, :] - Q[None, :, :]
                    if bound >= 2**63:
                        est = (diff.astype(np.float64) ** 2).sum(-1)
                        for r, c in np.argwhere(est >= 2.0**62):
                            exact = sum(int(x) * int(x) for x in diff[r, c])
                            if exact > INT64_MAX:
                                raise OverflowError(
                                    "pair search: squared distance exceeds 64-bit range"
                                )
                    out[r0 - i0:r1 - i0] = (diff * diff).sum(-1)
                return out

            return g

        def first_of_each(rows, n_keys):
            """The first ``kk`` columns of ``rows`` in order for each value of its first ``n_keys`` rows,
            and their places, from 0."""
            rows = rows[:, np.lexsort(rows[::-1])]
            n_rows = rows.shape[1]
            starts = np.flatnonzero(np.append(True, (rows[:n_keys, 1:] != rows[:n_keys, :-1]).any(axis=0))[:n_rows])
            place = np.arange(n_rows) - np.repeat(starts, np.diff(np.append(starts, n_rows)))
            return rows[:, place < kk], place[place < kk]

        if mode == "visits":
            if diag:
                ia = ib = order
            else:
                ia, ib = np.nonzero(ma)[0][oa], np.nonzero(mb)[0][ob]
            every_reach, every_part = tbl.column("_reach").to_numpy(), tbl.column("_part").to_numpy()
            stored = tbl.column("_stored").to_numpy(zero_copy_only=False)
            ends = np.arange(segments + 1) * d // segments
            sizes = np.maximum(np.diff(ends), 1)
            every_sum = np.stack([X[:, i:j].sum(axis=1) for i, j in zip(ends, ends[1:])], axis=1).astype(np.float64)

            def visit(ip, P_ids, P, iq, Q_ids, Q):
                """For each point of P its nearest stored points in the blocks of Q that it reaches."""
                reach, home, asking = every_reach[ip], every_part[ip], every_sum[ip]
                part, hosts = np.where(stored[iq], every_part[iq], -1), every_sum[iq]
                best = np.empty((3, 0), np.int64)  # place in P, dist_sq, id
                found, n_found = [best], 0
                for block in np.unique(part[part >= 0]):
                    at = np.flatnonzero(part == block)
                    low, high = hosts[at].min(axis=0), hosts[at].max(axis=0)
                    gaps = np.maximum(0, np.maximum(low - asking, asking - high))
                    near = (gaps**2 / sizes).sum(axis=1) * (1 - 1e-9) <= reach
                    may = np.flatnonzero(near & (home != block))
                    sqdist, step = make_sqdist(P[may], Q[at]), max(1, (1 << 20) // len(at))
                    for i0 in range(0, len(may), step):
                        rows = may[i0:i0 + step]
                        D = sqdist(i0, i0 + len(rows))
                        rr, cc = np.nonzero(D <= reach[rows, None])
                        found.append(np.array([rows[rr], D[rr, cc].astype(np.int64), Q_ids[at[cc]]]))
                        n_found += len(rr)
                        if n_found > kk * len(P):  # nearer points found so far leave fewer to look at
                            best, place = first_of_each(np.concatenate(found, axis=1), 1)
                            full = best[:, place == kk - 1]
                            reach[full[0]] = np.minimum(reach[full[0]], full[1])
                            found, n_found = [best], 0
                best, _ = first_of_each(np.concatenate(found, axis=1), 1)
                return np.array([P_ids[best[0]], best[2], best[1]])

            result = visit(ia, A_ids, A, ib, B_ids, B)
            if not diag:
                result = np.concatenate([result, visit(ib, B_ids, B, ia, A_ids, A)], axis=1)
            return out_table(list(zip(("query_id", "stored_id", "dist_sq"), result)), result.shape[1])

        sqdist = make_sqdist(A, B)

        rows_per_chunk = max(1, (1 << 21) // max(1, nb))

        if mode == "pairs":
            best_d = np.empty(0, np.int64)
            best_a = np.empty(0, np.int64)
            best_b = np.empty(0, np.int64)
            i1 = 0
            while i1 < na:
                # Few rows until k pairs are known, since all of theirs are candidates.
                i0, full = i1, len(best_d) == kk
                i1 = min(na, i0 + (rows_per_chunk if full else max(1, rows_per_chunk >> 5)))
                D = sqdist(i0, i1)
                mask = D <= best_d[-1] if full else np.ones(D.shape, dtype=bool)
                if diag:
                    mask &= np.arange(nb)[None, :] > np.arange(i0, i1)[:, None]
                if marked:
                    mask &= marked[0][i0:i1, None] | marked[1][None, :]
                rr, cc = np.nonzero(mask)
                x, y, cd = A_ids[rr + i0], B_ids[cc], D[rr, cc].astype(np.int64)
                keep = x != y
                if keep.sum() > kk:
                    keep &= cd <= np.partition(cd[keep], kk - 1)[kk - 1]
                x, y, cd = x[keep], y[keep], cd[keep]
                best_d = np.concatenate([best_d, cd])
                best_a = np.concatenate([best_a, np.minimum(x, y)])
                best_b = np.concatenate([best_b, np.maximum(x, y)])
                sel = np.lexsort((best_b, best_a, best_d))[:kk]
                best_d, best_a, best_b = best_d[sel], best_a[sel], best_b[sel]
            return out_table([("id_a", best_a), ("id_b", best_b), ("dist_sq", best_d)], len(best_d))

        if mode == "radius":
            parts_a, parts_b, parts_d = [], [], []
            for i0 in range(0, na, rows_per_chunk):
                i1 = min(na, i0 + rows_per_chunk)
                D = sqdist(i0, i1)
                mask = D <= (kk if "_k" in tbl.column_names else max_dist_sq)
                if diag:
                    mask &= np.arange(nb)[None, :] > np.arange(i0, i1)[:, None]
                if marked:
                    mask &= marked[0][i0:i1, None] | marked[1][None, :]
                rr, cc = np.nonzero(mask)
                x, y, cd = A_ids[rr + i0], B_ids[cc], D[rr, cc].astype(np.int64)
                keep = x != y
                parts_a.append(np.minimum(x, y)[keep])
                parts_b.append(np.maximum(x, y)[keep])
                parts_d.append(cd[keep])
            ca = np.concatenate(parts_a) if parts_a else np.empty(0, np.int64)
            cb = np.concatenate(parts_b) if parts_b else np.empty(0, np.int64)
            cd = np.concatenate(parts_d) if parts_d else np.empty(0, np.int64)
            return out_table([("id_a", ca), ("id_b", cb), ("dist_sq", cd)], len(cd))

        if mode == "between":
            ia, ib = (order, order) if diag else (np.nonzero(ma)[0][oa], np.nonzero(mb)[0][ob])
            part, reach = tbl.column("_part").to_numpy(), tbl.column("_reach").to_numpy()
            best = np.empty((5, 0), np.int64)  # part_hi, part_lo, dist_sq, id_a, id_b
            for i0 in range(0, na, rows_per_chunk):
                i1 = min(na, i0 + rows_per_chunk)
                D = sqdist(i0, i1)
                mask = D <= reach[ia[i0:i1], None]
                mask &= D <= reach[ib][None, :]
                mask &= part[ia[i0:i1], None] != part[ib][None, :]
                if diag:
                    mask &= np.arange(nb)[None, :] > np.arange(i0, i1)[:, None]
                rr, cc = np.nonzero(mask)
                x, y, p, q = A_ids[rr + i0], B_ids[cc], part[ia[rr + i0]], part[ib[cc]]
                new = [np.maximum(p, q), np.minimum(p, q), D[rr, cc].astype(np.int64), np.minimum(x, y), np.maximum(x, y)]
                best, _ = first_of_each(np.concatenate([best, np.array(new, dtype=np.int64)], axis=1), 2)
            return out_table(list(zip(("part_hi", "part_lo", "dist_sq", "id_a", "id_b"), best)), best.shape[1])

        if mode == "histogram":
            counts = np.zeros(64, dtype=np.int64)
            for i0 in range(0, na, rows_per_chunk):
                i1 = min(na, i0 + rows_per_chunk)
                D = sqdist(i0, i1)
                if diag:
                    mask = np.arange(nb)[None, :] > np.arange(i0, i1)[:, None]
                else:
                    mask = np.ones(D.shape, dtype=bool)
                mask &= A_ids[i0:i1, None] != B_ids[None, :]
                x = D[mask] + 1
                if x.size == 0:
                    continue
                _, e = np.frexp(x.astype(np.float64))
                b = np.minimum(e.astype(np.int64) - 1, 62)
                b = np.where(np.left_shift(np.int64(1), b) > x, b - 1, b)
                counts += np.bincount(b, minlength=64)[:64]
            bins = np.nonzero(counts)[0]
            return out_table([("bin", bins), ("n_pairs", counts[bins])], len(bins))

        if mode in ("neighbors", "matches"):
            q_all, n_all, d_all = [], [], []

            def per_row_best(D, q_ids, c_ids):
                r, c = D.shape
                if c > kk:
                    kth = np.partition(D, kk - 1, axis=1)[:, kk - 1]
                    less = D < kth[:, None]
                    eq = D == kth[:, None]
                    need = kk - less.sum(1)
                    take = eq & (np.cumsum(eq, axis=1) <= need[:, None])
                    sel = less | take
                else:
                    sel = np.ones(D.shape, dtype=bool)
                sel &= D != INT64_MAX
                rr, cc = np.nonzero(sel)
                q_all.append(q_ids[rr])
                n_all.append(c_ids[cc])
                d_all.append(D[rr, cc])

            for i0 in range(0, na, rows_per_chunk):
                i1 = min(na, i0 + rows_per_chunk)
                D = sqdist(i0, i1)
                if mode == "neighbors":
                    D[A_ids[i0:i1, None] == B_ids[None, :]] = INT64_MAX
                per_row_best(D, A_ids[i0:i1], B_ids)
            if mode == "neighbors" and not diag and na and nb:
                # The other side of an off-diagonal tile: B's points against A.
                back = make_sqdist(B, A)
                rows2 = max(1, (1 << 21) // na)
                for i0 in range(0, nb, rows2):
                    i1 = min(nb, i0 + rows2)
                    D = back(i0, i1)
                    D[B_ids[i0:i1, None] == A_ids[None, :]] = INT64_MAX
                    per_row_best(D, B_ids[i0:i1], A_ids)
            q = np.concatenate(q_all) if q_all else np.empty(0, np.int64)
            nn = np.concatenate(n_all) if n_all else np.empty(0, np.int64)
            dd = np.concatenate(d_all) if d_all else np.empty(0, np.int64)
            names = ("point_id", "neighbor_id") if mode == "neighbors" else ("query_id", "stored_id")
            return out_table([(names[0], q), (names[1], nn), ("dist_sq", dd)], len(dd))

        raise ValueError(f"unknown pair search mode {mode!r}")

    return kernel


def blocks_per_group(n_points: Column, block_points: int = BLOCK_POINTS) -> Column:
    """Blocks that the search cuts a group of ``n_points`` points into."""
    return F.greatest(F.lit(1), F.ceil(n_points / F.lit(block_points))).cast("int")


def _group_sizes(points: DataFrame, group_cols: list[str], k_col: str | None, block_points: int) -> DataFrame:
    """Points (``_n``) and blocks (``_t``) per group and, for a per-group k, the
    group's k (``_k``). A group of one point has no pairs and no neighbours."""
    kagg = [F.max(F.col(k_col)).cast("int").alias("_k")] if k_col else []
    counts = points.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("_n"), *kagg)
    return counts.where(F.col("_n") >= 2).withColumn("_t", blocks_per_group(F.col("_n"), block_points))


def _tiles(blocks: DataFrame, others: Column) -> DataFrame:
    """Copy every point into the tiles of its block ``_blk`` with each of ``others``."""
    return blocks.withColumn("_j", F.explode(others)).withColumns(
        {"_ti": F.least("_blk", "_j"), "_tj": F.greatest("_blk", "_j")})


def _cuts_before(value: Column, inclusive: bool = False) -> Column:
    """How many of the ascending ``_cuts`` lie below ``value`` (or at it, if ``inclusive``),
    by binary search."""
    steps = F.array(*(F.lit(1 << i) for i in reversed(range(SUM_RANGES.bit_length()))))

    def search(v):
        def step(at, size):
            cut = F.get("_cuts", at + size - 1)
            return F.when(cut <= v if inclusive else cut < v, at + size).otherwise(at)

        return F.aggregate(steps, F.lit(0), step)

    # Through an array, so that the value is worked out once and not again in every step.
    return F.transform(F.array(value), search)[0]


def _sum_blocks(points: DataFrame, group_cols: list[str]) -> DataFrame:
    """Give every point of groups with several blocks its block by ranges of the
    coordinate sum: range ``i`` holds sums from ``_cuts[i - 1]`` to ``_cuts[i]`` and has
    ``_parts`` blocks. A sum that several cuts share is dealt out over their ranges
    by the id, so a frequent vector does not fill one block."""
    total = F.aggregate("_vec", F.lit(0).cast("bigint"), lambda acc, x: acc + x.cast("bigint"))
    shares = [i / SUM_RANGES for i in range(1, SUM_RANGES)]
    ranges = F.least("_t", F.lit(SUM_RANGES))
    # Written, since a repeated task must see the same approximate quantiles.
    quantiles = cut_lineage(points.groupBy(*group_cols, "_t").agg(
        F.percentile_approx(total, shares, 10 * SUM_RANGES).alias("_q"), F.max(F.size("_vec")).alias("_dim")))
    cuts = quantiles.select(
        *group_cols, "_dim", ranges.alias("_ranges"), F.ceil(F.col("_t") / ranges).cast("int").alias("_parts"),
        F.transform(F.slice(F.sequence(F.lit(1), ranges), F.lit(1), ranges - 1),
                    lambda i: F.element_at("_q", F.floor(i * SUM_RANGES / ranges).cast("int"))).alias("_cuts"))
    placed = points.join(broadcast_if_small(cuts, RANGES_MAX_GROUPS), group_cols).withColumn("_sum", total)
    placed = placed.withColumns({"_below": _cuts_before(F.col("_sum")), "_up_to": _cuts_before(F.col("_sum"), True)})
    part = F.pmod(F.xxhash64("_id", F.lit("part")), F.col("_parts"))
    dealt = F.col("_below") + F.pmod(F.xxhash64("_id"), F.col("_up_to") - F.col("_below") + 1)
    return placed.withColumn("_range", dealt.cast("int")).withColumn(
        "_blk",
        F.when(F.size("_vec") != F.col("_dim"), F.raise_error(F.lit("pair search: vectors of one group differ in length")))
        .otherwise(F.col("_range") * F.col("_parts") + part).cast("int"))


def _blocks_within(max_dist_sq: Column) -> Column:
    """Blocks that may hold a point within ``max_dist_sq`` (null: any distance) of a
    point placed by :func:`_sum_blocks`, its own block included. Only the ranges near the
    point's own sum are named, so most points stay out of the tiles beside their block."""
    # A little slack, since the root is rounded.
    gap = F.ceil(F.sqrt(F.col("_dim") * max_dist_sq.cast("double")) * F.lit(1 + 1e-9))
    first = F.when(max_dist_sq.isNull(), 0).otherwise(_cuts_before(F.col("_sum") - gap))
    last = F.when(max_dist_sq.isNull(), F.col("_ranges") - 1).otherwise(_cuts_before(F.col("_sum") + gap, True))
    return F.sequence(first * F.col("_parts"), (last + 1) * F.col("_parts") - 1)


def _closest_in_near_blocks(blocks: DataFrame, gcols: list[str], search, limit: Column, within: Column | None = None) -> DataFrame:
    """Candidates for the ``limit`` closest pairs per group of points placed by
    :func:`_sum_blocks`. Each block is searched by itself first; the last of the pairs found
    there tells how far apart the blocks still to compare can be. Pairs farther apart than
    ``within`` (null: any) may be missing."""
    near = cut_lineage(search(blocks.withColumns({"_ti": F.col("_blk"), "_tj": F.col("_blk")})))
    reach = top_pairs(near, gcols, limit).where(F.col("rank") == limit).select(*gcols, F.col("dist_sq").alias("_reach"))
    bounded = blocks.join(broadcast_if_small(reach), gcols, "left")
    reach = F.col("_reach") if within is None else F.least("_reach", within)
    return near.union(search(_tiles(bounded, _blocks_within(reach)).where("_j != _blk")))


def _with_group(points: DataFrame, group_cols: Sequence[str]) -> tuple[DataFrame, list[str], bool]:
    group_cols = list(group_cols)
    if group_cols:
        return points, group_cols, False
    return points.withColumn("_g", F.lit(0)), ["_g"], True


def _packed(kernel, group_cols: Sequence[str]):
    """Run ``kernel`` once per group of a table that may hold several groups.

    Small groups share one call (see :func:`_run`); the table is sorted by the
    group columns and cut where they change, so groups never mix even when two
    of them were sent to the same call."""
    group_cols = list(group_cols)

    def multi(tbl):
        import numpy as np
        import pyarrow as pa
        import pyarrow.compute as pc

        n = tbl.num_rows
        if n == 0:
            return kernel(tbl)
        t = tbl.take(pc.sort_indices(tbl, sort_keys=[(g, "ascending") for g in group_cols]))
        change = np.zeros(n, dtype=bool)
        change[0] = True
        for g in group_cols:
            a = t.column(g).combine_chunks()
            if n > 1:
                diff = pc.fill_null(pc.not_equal(a.slice(1), a.slice(0, n - 1)), True)
                change[1:] |= diff.to_numpy(zero_copy_only=False)
        starts = np.nonzero(change)[0].tolist()
        ends = starts[1:] + [n]
        if len(starts) == 1:
            return kernel(t)
        return pa.concat_tables([kernel(t.slice(a, b - a)) for a, b in zip(starts, ends)])

    return multi


def _checked_dist_sq(a, b):
    """Exact squared distance as BIGINT; raises on unequal lengths or null coordinates,
    as the tile kernel does."""
    d = vectors.dist_sq(a, b)
    return (
        F.when(F.size(a) != F.size(b),
               F.raise_error(F.lit("pair search: vectors of one group differ in length")))
        .when(d.isNull(), F.raise_error(F.lit("pair search: a vector or coordinate is null")))
        .otherwise(d)
    )


def _small_groups(s, gcols, mode, k_col=None, k=0, max_dist_sq=0):
    """The search over small groups as an equi-join of each group with itself.

    ``s`` holds the points of the small groups (``gcols, _id, _vec[, _k]``).
    Returns the same columns as the tile kernel for ``mode``; for ``pairs`` and
    ``neighbors`` every candidate is returned and the ranking that follows cuts
    it to k."""
    kept = ["_k"] if k_col else []
    a = s.select(*gcols, F.col("_id").alias("_ia"), F.col("_vec").alias("_va"), *kept)
    b = s.select(*gcols, F.col("_id").alias("_ib"), F.col("_vec").alias("_vb"))
    j = a.join(b, gcols)
    j = j.where(F.col("_ia") != F.col("_ib")) if mode == "neighbors" else j.where(F.col("_ia") < F.col("_ib"))
    j = j.withColumn("_d", _checked_dist_sq(F.col("_va"), F.col("_vb")))
    k_out = [F.col("_k").cast("bigint").alias("_k")] if k_col else []
    if mode == "pairs":
        return j.select(*gcols, F.col("_ia").alias("id_a"), F.col("_ib").alias("id_b"),
                        F.col("_d").alias("dist_sq"), *k_out)
    if mode == "radius":
        return j.where(F.col("_d") <= F.lit(max_dist_sq)).select(
            *gcols, F.col("_ia").alias("id_a"), F.col("_ib").alias("id_b"), F.col("_d").alias("dist_sq"))
    if mode == "neighbors":
        return j.select(*gcols, F.col("_ia").alias("point_id"), F.col("_ib").alias("neighbor_id"),
                        F.col("_d").alias("dist_sq"), *k_out)
    if mode == "histogram":
        # floor(log2(d + 1)) exactly: the bit length of d + 1, less one.
        bin_ = (F.length(F.bin(F.col("_d") + F.lit(1))) - F.lit(1)).cast("bigint")
        return j.groupBy(*gcols, bin_.alias("bin")).agg(F.count(F.lit(1)).cast("bigint").alias("n_pairs"))
    raise ValueError(f"unknown pair search mode {mode!r}")


def _tile_search(points, gcols, mode, result_fields, k_col=None, extra=(), **params):
    """A function that runs the tile kernel over a table of tiles with ``_pack``, the
    Python call that a group's tiles belong to. ``extra`` names more columns it reads."""
    fields = list(result_fields) + (["_k"] if k_col else [])
    schema = T.StructType([points.schema[g] for g in gcols] + [T.StructField(n, T.LongType(), False) for n in fields])
    kernel = _packed(_tile_kernel(mode, gcols, **params), gcols)
    columns = [*gcols, "_pack", "_ti", "_tj", "_blk", "_id", "_vec", *(["_k"] if k_col else []), *extra]
    return lambda tiles: tiles.select(*columns).groupBy("_pack", "_ti", "_tj").applyInArrow(kernel, schema)


def _run(points, group_cols, id_col, vec_col, mode, result_fields, block_points, k_col=None,
         small_group_points=0, **params):
    pts, gcols, synthetic = _with_group(points, group_cols)
    spark = points.sparkSession
    sizes = cut_lineage(_group_sizes(pts, gcols, k_col, block_points))
    n_groups, n_points, most_blocks = sizes.agg(F.count(F.lit(1)), F.sum("_n"), F.max("_t")).first()
    # Every point with its group's size (and k); groups of one point drop out.
    tagged = pts.select(*gcols, F.col(id_col).cast("bigint").alias("_id"), F.col(vec_col).alias("_vec")).join(
        F.broadcast(sizes) if n_groups <= BROADCAST_MAX_ROWS else sizes, gcols)
    # Groups that fit one tile are packed by a hash of their key into a number
    # of calls that grows with the data and the cluster, instead of one Python
    # call per group; a tile of a larger group keeps its own call (a hash
    # collision only puts two of them in the same call, where they are split).
    packs = _pack_count(spark, n_points)
    ghash = F.xxhash64(*gcols)
    pack = F.when(F.col("_t") == 1, F.pmod(ghash, F.lit(packs))).otherwise(
        F.lit(packs) + F.pmod(ghash, F.lit(1 << 40)))

    run_tiles = _tile_search(tagged, gcols, mode, result_fields, k_col, **params)

    def search(tiles):
        return run_tiles(tiles.withColumn("_pack", pack))

    def in_one_block(blocks):
        return search(blocks.withColumns({"_ti": F.col("_blk"), "_tj": F.col("_blk")}))

    large = tagged.where(F.col("_n") > F.lit(small_group_points))
    if (most_blocks or 1) == 1:
        out = in_one_block(large.withColumn("_blk", F.lit(0)))
    elif mode in ("pairs", "radius") and most_blocks > SKIPPING_BLOCKS:
        large = cut_lineage(large)
        blocks = _sum_blocks(large.where("_t > 1"), gcols)
        out = in_one_block(large.where("_t = 1").withColumn("_blk", F.lit(0)))
        if mode == "radius":
            out = out.union(search(_tiles(blocks, _blocks_within(F.lit(params["max_dist_sq"])))))
        else:
            out = out.union(_closest_in_near_blocks(blocks, gcols, search, F.col("_k") if k_col else F.lit(params["k"])))
    else:
        hashed = large.withColumn("_blk", F.pmod(F.xxhash64("_id"), F.col("_t")).cast("int"))
        out = search(_tiles(hashed, F.sequence(F.lit(0), F.col("_t") - 1)))
    if small_group_points >= 2:
        small = tagged.where(F.col("_n") <= F.lit(small_group_points))
        out = out.unionByName(_small_groups(small, gcols, mode, k_col, **params))
    return out, gcols, synthetic


def _run_marked(points, gcols, mode, result_fields, block_points, within, k_col=None, **params):
    """Compare the points marked ``_first`` with the others of their group and, if
    ``within`` is set, with each other. Blocks of marked points are numbered first, and
    only tiles that hold such a block are formed, so the work is that of the marked
    points times the group, not of all its pairs. With many marked points that would copy
    every point many times; close pairs are then looked for in blocks with near sums only."""
    first = F.col("_first")

    def blocks(chosen):
        return F.ceil(F.count_if(chosen) / F.lit(block_points)).cast("int")

    sizes = cut_lineage(points.groupBy(*gcols).agg(
        blocks(first).alias("_t1"), blocks(~first).alias("_t2"), F.count(F.lit(1)).alias("_n")).where("_t1 > 0"))
    n_points, most_marked = sizes.agg(F.sum("_n"), F.max("_t1")).first()
    packs = _pack_count(points.sparkSession, n_points)
    if within and (most_marked or 0) > MARKED_BLOCKS:
        sized = sizes.select(*gcols, blocks_per_group(F.col("_n"), block_points).alias("_t"))
        near_sums = _sum_blocks(points.join(broadcast_if_small(sized), gcols), gcols).withColumn(
            "_pack", F.pmod(F.xxhash64(*gcols), F.lit(packs)))
        search = _tile_search(points, gcols, mode, result_fields, k_col, ["_first"], **params)
        if mode == "radius":
            return search(_tiles(near_sums, _blocks_within(F.col("_k"))))
        return _closest_in_near_blocks(near_sums, gcols, search, F.col("_k"), F.col("_within"))
    key, last = F.xxhash64("_id"), F.col("_t1") + F.col("_t2") - 1
    placed = points.join(broadcast_if_small(sizes), gcols).withColumns({
        "_pack": F.pmod(F.xxhash64(*gcols), F.lit(packs)),
        "_blk": F.when(first, F.pmod(key, F.col("_t1"))).otherwise(F.col("_t1") + F.pmod(key, F.col("_t2"))).cast("int")})
    compared = F.sequence(F.lit(0), last) if within else F.when(F.col("_t2") > 0, F.sequence("_t1", last))
    tiles = _tiles(placed, F.when(first, compared).otherwise(F.sequence(F.lit(0), F.col("_t1") - 1)))
    return _tile_search(points, gcols, mode, result_fields, k_col, **params)(tiles)


def _pack_count(spark, n_points: int | None) -> int:
    return max(4 * _salt_count(spark), (n_points or 0) // PACK_POINTS)


def _salt_count(spark) -> int:
    """Salts of the first ranking level: as many as the cluster runs tasks at once."""
    return max(spark.sparkContext.defaultParallelism,
               int(spark.conf.get("spark.sql.shuffle.partitions", "200")))


def _check_k(k) -> tuple[int, str | None]:
    """``k`` is a positive int, or the name of a column holding each group's k."""
    if isinstance(k, str):
        return 0, k
    if not isinstance(k, int) or isinstance(k, bool) or k < 1:
        raise ValueError(f"k must be a positive integer, got {k!r}")
    return k, None


def top_pairs(pairs: DataFrame, group_cols: Sequence[str], limit) -> DataFrame:
    """The first ``limit`` pairs per group by ``(dist_sq, id_a, id_b)``, with ``rank``.

    ``limit`` is a column (a literal or one holding each group's k). Two-level
    ranking: all of a large group's candidates would otherwise meet in one
    window task. They are first cut to ``limit`` per salt (a hash of the pair,
    so a retried task puts every pair in the same salt again) in parallel, and
    only salts * limit rows per group reach the final ranking. Pairs must be
    unique per group."""
    salts = _salt_count(pairs.sparkSession)
    order = ["dist_sq", "id_a", "id_b"]
    w1 = Window.partitionBy(*group_cols, "_salt").orderBy(*order)
    pre = (
        pairs.withColumn("_salt", F.pmod(F.xxhash64("id_a", "id_b"), F.lit(salts)))
        .withColumn("_r", F.row_number().over(w1))
        .where(F.col("_r") <= limit)
        .drop("_r", "_salt")
    )
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return pre.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= limit)


def closest_pairs(points: DataFrame, k: int, group_cols: Sequence[str] = (), id_col: str = "id",
                  vec_col: str = "vec", block_points: int = BLOCK_POINTS,
                  small_group_points: int = 0) -> DataFrame:
    """The k closest pairs of different points per group.

    Returns ``group_cols..., rank INT, id_a BIGINT, id_b BIGINT, dist_sq BIGINT,
    distance DOUBLE`` ranked by ``(dist_sq, id_a, id_b)``; fewer rows when a
    group has fewer pairs. Ids must be unique within a group.
    """
    k, k_col = _check_k(k)
    out, gcols, synthetic = _run(points, group_cols, id_col, vec_col, "pairs",
                                 ["id_a", "id_b", "dist_sq"], block_points, k_col=k_col,
                                 small_group_points=small_group_points, k=k)
    ranked = top_pairs(out, gcols, F.col("_k") if k_col else F.lit(k))
    keep = [] if synthetic else list(gcols)
    return ranked.select(
        *keep,
        F.col("rank").cast("int").alias("rank"),
        "id_a",
        "id_b",
        "dist_sq",
        F.sqrt(F.col("dist_sq").cast("double")).alias("distance"),
    )


def closest_pairs_between(points: DataFrame, part: str, reach: str, k: str, group_cols: Sequence[str], id_col: str = "id",
                          vec_col: str = "vec", block_points: int = BLOCK_POINTS) -> DataFrame:
    """The closest pairs of points from different parts, for every two parts of a group:
    ``group_cols..., part_hi, part_lo, id_a, id_b, dist_sq``.

    A pair counts if its squared distance is at most the ``reach`` (a DOUBLE column, maybe
    infinite) of both its points. The column ``k`` holds how many pairs each two parts of
    a group want. They get these and maybe more, from several tiles."""
    gcols = list(group_cols)
    points = points.select(*gcols, F.col(id_col).cast("bigint").alias("_id"), F.col(vec_col).alias("_vec"),
                           F.col(part).cast("bigint").alias("_part"), F.col(reach).alias("_reach"), F.col(k).alias("_k"))
    sizes = cut_lineage(_group_sizes(points, gcols, None, block_points))
    packs = _pack_count(points.sparkSession, sizes.agg(F.sum("_n")).first()[0])
    blocks = _sum_blocks(points.join(broadcast_if_small(sizes), gcols), gcols)
    near = F.when(F.col("_reach") < F.lit(float("inf")), F.col("_reach"))
    tiles = _tiles(blocks, _blocks_within(near)).withColumn("_pack", F.pmod(F.xxhash64(*gcols), F.lit(packs)))
    search = _tile_search(points, gcols, "between", ["part_hi", "part_lo", "dist_sq", "id_a", "id_b"], k, ["_part", "_reach"])
    return search(tiles).drop("_k")


def closest_pairs_of_changed(points: DataFrame, changed: str, k: str, group_cols: Sequence[str], within: str | None = None,
                             id_col: str = "id", vec_col: str = "vec", block_points: int = BLOCK_POINTS) -> DataFrame:
    """Like :func:`closest_pairs`, but only pairs with a point whose flag ``changed`` is
    set. ``k`` names the column of each group's k. Pairs of unchanged points are never
    returned. ``within`` may name a column with the squared distance of each group (null:
    any) beyond which pairs are not needed; some of those may be missing."""
    gcols = list(group_cols)
    marked = points.select(*gcols, F.col(id_col).cast("bigint").alias("_id"), F.col(vec_col).alias("_vec"),
                           F.col(changed).alias("_first"), F.col(k).alias("_k"),
                           (F.col(within) if within else F.lit(None)).cast("bigint").alias("_within"))
    found = _run_marked(marked, gcols, "pairs", ["id_a", "id_b", "dist_sq"], block_points, within=True, k_col=k)
    return top_pairs(found, gcols, F.col("_k")).select(*gcols, "rank", "id_a", "id_b", "dist_sq")


def pairs_of_changed_within(points: DataFrame, changed: str, reach: str, group_cols: Sequence[str], id_col: str = "id",
                            vec_col: str = "vec", block_points: int = BLOCK_POINTS) -> DataFrame:
    """All pairs with a point whose flag ``changed`` is set and a squared distance of at
    most the group's ``reach``, a column that is equal for all points of a group."""
    gcols = list(group_cols)
    marked = points.select(*gcols, F.col(id_col).cast("bigint").alias("_id"), F.col(vec_col).alias("_vec"),
                           F.col(changed).alias("_first"), F.col(reach).cast("bigint").alias("_k"))
    found = _run_marked(marked, gcols, "radius", ["id_a", "id_b", "dist_sq"], block_points, within=True, k_col=reach)
    return found.drop("_k")


def closest_pairs_of_blocks(points: DataFrame, block: str, k: str, group_cols: Sequence[str], id_col: str = "id",
                            vec_col: str = "vec") -> DataFrame:
    """Like :func:`closest_pairs`, found through blocks given by the column ``block``. Each
    block is searched by itself first; its pairs bound the search between blocks, so points
    are not copied to every other block. ``k`` names the column of each group's k."""
    gcols, limit = list(group_cols), F.col("_k")
    ks = broadcast_if_small(points.groupBy(*gcols).agg(F.max(k).alias("_k")))
    inside = closest_pairs(points, k, [*gcols, block], id_col, vec_col).select(*gcols, "id_a", "id_b", "dist_sq")
    inside = cut_lineage(top_pairs(inside.join(ks, gcols), gcols, limit))
    last = inside.where(F.col("rank") == limit).select(*gcols, F.col("dist_sq").cast("double").alias("_last"))
    bounded = points.join(broadcast_if_small(last), gcols, "left").withColumn("_within", F.coalesce("_last", F.lit(float("inf"))))
    between = closest_pairs_between(bounded, block, "_within", k, gcols, id_col, vec_col)
    found = inside.drop("rank").unionByName(between.select(*gcols, "id_a", "id_b", "dist_sq").join(ks, gcols))
    return top_pairs(found, gcols, limit).select(
        *gcols, F.col("rank").cast("int").alias("rank"), "id_a", "id_b", "dist_sq",
        F.sqrt(F.col("dist_sq").cast("double")).alias("distance"))


def _stored_matches(queries, stored, gcols, id_col, vec_col, block_points, k):
    columns = [*gcols, F.col(id_col).cast("bigint").alias("_id"), F.col(vec_col).alias("_vec")]
    both = queries.select(*columns, F.lit(True).alias("_first")).union(stored.select(*columns, F.lit(False)))
    return _run_marked(both, gcols, "matches", ["query_id", "stored_id", "dist_sq"], block_points, within=False, k=k)


def nearest_stored(queries: DataFrame, stored: DataFrame, group_cols: Sequence[str], id_col: str = "id",
                   vec_col: str = "vec", block_points: int = BLOCK_POINTS) -> DataFrame:
    """For each query the nearest stored point of its group, ties to the smaller id.

    Returns ``group_cols..., query_id, stored_id, dist_sq``; a query whose group holds
    no stored point has no row. Ids of the two tables are unrelated."""
    gcols = list(group_cols)
    found = _stored_matches(queries, stored, gcols, id_col, vec_col, block_points, k=1)
    best = found.groupBy(*gcols, "query_id").agg(F.min(F.struct("dist_sq", "stored_id")).alias("_m"))
    return best.select(*gcols, "query_id", "_m.stored_id", "_m.dist_sq")


def nearest_stored_points(queries: DataFrame, stored: DataFrame, k: int, group_cols: Sequence[str], id_col: str = "id",
                          vec_col: str = "vec", block_points: int = BLOCK_POINTS) -> DataFrame:
    """The ``k`` nearest stored points of each query, with ``rank``; see :func:`nearest_stored`."""
    gcols = list(group_cols)
    found = _stored_matches(queries, stored, gcols, id_col, vec_col, block_points, _check_k(k)[0])
    w = Window.partitionBy(*gcols, "query_id").orderBy("dist_sq", "stored_id")
    return found.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def nearest_neighbors(points: DataFrame, k: int, group_cols: Sequence[str] = (), id_col: str = "id",
                      vec_col: str = "vec", block_points: int = BLOCK_POINTS,
                      small_group_points: int = 0) -> DataFrame:
    """Each point's k nearest other points of its group.

    Returns ``group_cols..., point_id, rank INT, neighbor_id, dist_sq`` ranked by
    ``(dist_sq, neighbor_id)``.
    """
    k, k_col = _check_k(k)
    out, gcols, synthetic = _run(points, group_cols, id_col, vec_col, "neighbors",
                                 ["point_id", "neighbor_id", "dist_sq"], block_points, k_col=k_col,
                                 small_group_points=small_group_points, k=k)
    w = Window.partitionBy(*gcols, "point_id").orderBy("dist_sq", "neighbor_id")
    limit = F.col("_k") if k_col else F.lit(k)
    ranked = out.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= limit)
    keep = [] if synthetic else list(gcols)
    return ranked.select(*keep, "point_id", F.col("rank").cast("int").alias("rank"), "neighbor_id", "dist_sq")


def pairs_within(points: DataFrame, max_dist_sq: int, group_cols: Sequence[str] = (), id_col: str = "id",
                 vec_col: str = "vec", block_points: int = BLOCK_POINTS,
                 small_group_points: int = 0) -> DataFrame:
    """All pairs of different points of a group with ``dist_sq <= max_dist_sq``."""
    if max_dist_sq < 0:
        raise ValueError("max_dist_sq must be non-negative")
    out, gcols, synthetic = _run(points, group_cols, id_col, vec_col, "radius",
                                 ["id_a", "id_b", "dist_sq"], block_points, small_group_points=small_group_points,
                                 max_dist_sq=int(max_dist_sq))
    keep = [] if synthetic else list(gcols)
    return out.select(*keep, "id_a", "id_b", "dist_sq",
                      F.sqrt(F.col("dist_sq").cast("double")).alias("distance"))


def distance_histogram(points: DataFrame, group_cols: Sequence[str] = (), id_col: str = "id",
                       vec_col: str = "vec", block_points: int = BLOCK_POINTS,
                       small_group_points: int = 0) -> DataFrame:
    """Exact pair counts per bin ``floor(log2(dist_sq + 1))`` (bins 0 to 63) per group."""
    out, gcols, synthetic = _run(points, group_cols, id_col, vec_col, "histogram",
                                 ["bin", "n_pairs"], block_points,
                                 small_group_points=small_group_points)
    keep = [] if synthetic else list(gcols)
    return out.groupBy(*gcols, "bin").agg(F.sum("n_pairs").alias("n_pairs")).select(
        *keep, F.col("bin").cast("int").alias("bin"), F.col("n_pairs").cast("bigint").alias("n_pairs"))


def near_copies(points: DataFrame, max_dist_sq: int, group_cols: Sequence[str], id_col: str = "id",
                vec_col: str = "vec") -> DataFrame:
    """The pairs of :func:`pairs_within` for a very small distance, without comparing
    all points of a group.

    Integer vectors at most ``max_dist_sq`` apart differ in at most that many
    coordinates. Cut into one segment more, they have an equal segment, so only
    points that share one are compared."""
    n = max_dist_sq + 1
    points = cut_lineage(points.select(*group_cols, id_col, vec_col))

    def segment(i):
        start = F.floor(F.size(vec_col) * i / n).cast("int")
        end = F.floor(F.size(vec_col) * (i + 1) / n).cast("int")
        # Different segments with an equal hash only add a comparison.
        return F.struct(F.lit(i).alias("no"), F.xxhash64(F.slice(vec_col, start + 1, end - start)).alias("key"))

    # Vectors travel only with segments that another point has too.
    shared = [*group_cols, "no", "key"]
    keys = points.select(*group_cols, id_col, F.explode(F.array(*map(segment, range(n)))).alias("_s")).select(*group_cols, id_col, "_s.*")
    repeated = keys.groupBy(*shared).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").drop("_n")
    meeting = keys.join(repeated, shared).groupBy(*group_cols, id_col).agg(F.collect_set(F.struct("no", "key")).alias("_s"))
    parts = cut_lineage(points.join(meeting, [*group_cols, id_col])).withColumn("_s", F.explode("_s"))
    found = pairs_within(parts.select(*group_cols, id_col, vec_col, "_s.*"), max_dist_sq, shared, id_col, vec_col,
                         small_group_points=SMALL_GROUP_POINTS)
    return found.drop("no", "key").distinct()
