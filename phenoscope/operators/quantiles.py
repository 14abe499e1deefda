"""Quantile groups with exact, linearly interpolated edges, computed without sorting a group in one task.

Rule. Within a group, with the n values sorted as x(0..n-1), edge i (i = 0..q) is the quantile at
position v = (n-1)*i/q, x(floor v) + (x(floor v + 1) - x(floor v)) * (v - floor v). Equal edges are
merged; the group code of a value is the number of distinct edges strictly below it, minus one,
at least 0 (groups are right-closed, the minimum falls in group 0). A single distinct edge gives
null codes. Ties always share a group.

Plan. Only 2(q+1) order statistics per group are needed, so instead of a window sort per group:

1. count rows per (group, value): a map-side combined aggregate;
2. cut each group's distinct values into chunks at approximate quantiles (a mergeable sketch),
   so a group holding a third of the data is spread over many tasks, and take running counts
   inside each (group, chunk);
3. per (group, chunk) totals, at most groups * chunks rows, give each chunk its offset; ranks
   of every distinct value follow with one join;
4. each distinct value emits the edge positions its rank interval covers (integer arithmetic),
   at most 2(q+1) rows per group; the edges are assembled per group from those rows.

The edges table has one row of at most q+1 doubles per group; it is broadcast when a known bound
on the number of groups (from the metadata) is under a limit, and shuffled otherwise.

Overlapping groups. When every row lies in many groups (a score's participants, once for each of
their phenotypes), :func:`member_ranks` sorts the rows once and keeps them whole, with a list of
the groups they are in; a row for each row and group is never shuffled or stored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from phenoscope.session import keep, materialize

# Broadcast a per-group side table only below this many rows, and below this many bytes.
BROADCAST_ROWS = 200_000
BROADCAST_BYTES = 64 << 20


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Broadcast hint for a side table whose counted size is under ``max_rows``; else unchanged."""
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def _num_partitions(df: DataFrame) -> int:
    return max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1)


def fits_broadcast(rows_bound: int | None, row_bytes: int = 64) -> bool:
    """A side table of at most ``rows_bound`` rows of about ``row_bytes`` bytes is small enough to broadcast."""
    return rows_bound is not None and rows_bound <= BROADCAST_ROWS and rows_bound * row_bytes <= BROADCAST_BYTES


def _hint(df: DataFrame, rows_bound: int | None, row_bytes: int = 64) -> DataFrame:
    """Broadcast a side table when a known bound on its size is under the limits.

    Without a bound the join is left to the planner (adaptive execution may still broadcast it
    at run time from measured sizes).
    """
    return F.broadcast(df) if fits_broadcast(rows_bound, row_bytes) else df


# A group with more distinct values than this is cut into chunks for its running counts.
CHUNK_VALUES = 1 << 20


def value_ranks(
    df: DataFrame, keys: Sequence[str], value: str, groups_bound: int | None = None, chunks: int | None = None, also: dict[str, Column] | None = None
) -> DataFrame:
    """Distinct (keys, value) with count c, rank interval [lo, lo + c) and group size n.

    ``also`` names more aggregates to take over the rows of each value.

    When no group has more than ``CHUNK_VALUES`` distinct values (one small aggregate tells), one
    window per group gives the running counts. Otherwise groups above that size are cut into
    ``chunks`` (default: the shuffle partition count) at approximate quantiles of a mergeable
    sketch, so chunk ids depend only on the data and a hot group is spread over many tasks. Running counts and chunk totals
    come from one window pass per (group, chunk); per-chunk offsets from a window over at most
    ``chunks`` rows per group. ``groups_bound`` (an upper bound on the number of groups) lets the
    small side tables be broadcast.
    """
    keys = list(keys)
    chunks, also = chunks or _num_partitions(df), also or {}
    more = [made.alias(name) for name, made in also.items()]
    counts = df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_c"), *more)
    # kept for the rank pass: the size check below would otherwise compute the counts twice
    counts = keep(counts)
    sizes = counts.groupBy(*keys).agg(F.count(F.lit(1)).alias("_distinct"))
    largest = sizes.agg(F.max("_distinct")).first()[0] or 0
    if chunks <= 1 or largest <= CHUNK_VALUES:
        whole = Window.partitionBy(*keys)
        return counts.select(
            *keys,
            value,
            "_c",
            F.coalesce(F.sum("_c").over(whole.orderBy(value).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias(
                "lo"
            ),
            F.sum("_c").over(whole).alias("n"),
            *also,
        )
    hot = counts.join(sizes.where(F.col("_distinct") > CHUNK_VALUES).select(*keys), keys, "left_semi")
    probs = [j / chunks for j in range(1, chunks)]
    bounds = hot.groupBy(*keys).agg(F.percentile_approx(value, probs, 10 * chunks).alias("_bounds"))
    counts = counts.join(_hint(bounds, groups_bound, 64 + 8 * chunks), keys, "left")
    chunk = F.coalesce(F.size(F.filter("_bounds", lambda b: b < F.col(value))), F.lit(0))
    counts = counts.withColumn("_chunk", chunk).drop("_bounds")
    inside = Window.partitionBy(*keys, "_chunk")
    before = inside.orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    local = counts.select(
        *keys,
        value,
        "_c",
        "_chunk",
        F.coalesce(F.sum("_c").over(before), F.lit(0)).alias("_before"),
        F.sum("_c").over(inside).alias("_tot"),
        *also,
    )
    totals = local.groupBy(*keys, "_chunk").agg(F.first("_tot").alias("_tot"))
    prior = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *keys,
        "_chunk",
        F.coalesce(F.sum("_tot").over(prior), F.lit(0)).alias("_off"),
        F.sum("_tot").over(Window.partitionBy(*keys)).alias("n"),
    )
    bound = None if groups_bound is None else groups_bound * chunks
    joined = local.join(_hint(offsets, bound), [*keys, "_chunk"])
    return joined.select(*keys, value, "_c", (F.col("_off") + F.col("_before")).alias("lo"), "n", *also)


def _index_range(lo: Column, hi: Column, n: Column, q: int) -> Column:
    """Edge indices i in 0..q with floor((n-1)*i/q) in [lo, hi), as an array (empty when none)."""
    m = n - 1
    i_min = F.when(m == 0, F.lit(0)).otherwise(F.floor((lo * q + m - 1) / m))
    i_max = F.when(m == 0, F.lit(q)).otherwise(F.floor((hi * q - 1) / m))
    i_min = F.greatest(i_min, F.lit(0)).cast("int")
    i_max = F.least(i_max, F.lit(q)).cast("int")
    return F.when(i_min <= i_max, F.sequence(i_min, i_max)).otherwise(F.array().cast("array<int>"))


def quantile_edges(
    df: DataFrame, keys: Sequence[str], value: str, q: int, groups_bound: int | None = None
) -> DataFrame:
    """Per group: ``edges``, the ascending distinct edges, and ``n``, the count of non-null values."""
    return edges_of_ranks(value_ranks(df, keys, value, groups_bound), keys, value, q)


def edges_of_ranks(ranks: DataFrame, keys: Sequence[str], value: str, q: int) -> DataFrame:
    """The edges from :func:`value_ranks`, so that one ranking serves several ``q``.

    Each distinct value emits the order statistics its rank interval covers: point (i, 0) is
    x(floor v_i) and point (i, 1) is x(floor v_i + 1), with v_i = (n-1)*i/q. A group gathers at
    most 2(q+1) points, looked up by ``2*i + role`` in a map.
    """
    keys = list(keys)
    lo, hi, n = F.col("lo"), F.col("lo") + F.col("_c"), F.col("n")
    lower = F.transform(_index_range(lo, hi, n, q), lambda i: i * 2)
    upper = F.transform(
        F.filter(_index_range(lo - 1, hi - 1, n, q), lambda i: ((n - 1) * i) % q != 0), lambda i: i * 2 + 1
    )
    pts = ranks.select(*keys, value, "n", F.explode(F.concat(lower, upper)).alias("_slot"))
    per_group = pts.groupBy(*keys).agg(
        F.map_from_entries(F.collect_list(F.struct("_slot", F.col(value)))).alias("_pts"), F.first("n").alias("n")
    )

    def edge(i: Column) -> Column:
        a = F.try_element_at("_pts", i * 2)
        b = F.try_element_at("_pts", i * 2 + 1)
        pos = (F.col("n") - 1).cast("double") * i / F.lit(float(q))
        return F.when(b.isNull(), a).otherwise(a + (b - a) * (pos - F.floor(pos)))

    edges = F.array_sort(F.array_distinct(F.transform(F.sequence(F.lit(0), F.lit(q)), edge)))
    return per_group.select(*keys, edges.alias("edges"), "n")


# Parts of the value range in which the rows of :func:`member_ranks` are sorted, and how many have a common first bound.
PARTS, STEP = 64, 8


def member_ranks(rows: DataFrame, set_id: str, value: str, group_counts: Sequence[int], amounts: bool = False) -> DataFrame:
    """What :func:`edges_of_ranks` needs, for groups that share rows: (set_id, member, value, _c, lo, n).

    A row has a ``set_id`` (a number or name), a value that is not null and ``members``, an int array: it lies in the group
    (set_id, member) of each. Only the order statistics at the edges of ``group_counts`` groups get a row of their own.
    With ``amounts``, an array beside ``members``, the values between them follow, merged as far as all of them
    fall into one quantile group, and each row has the sum ``_total`` and number ``_known`` of its amounts.

    Rows may have an int column ``beside``. Where it is not 0, the row lies, for each ``member``, in the group numbered
    ``member + beside`` too, so that its arrays need not be twice as long. No row has such a number among its ``members``.

    The values of each set are cut into parts at sketch quantiles. Counts of each part and group say at which rank
    a group goes on in a part, so the parts are sorted and read apart, batch by batch.
    """
    probs = [j / PARTS for j in range(1, PARTS)]
    bounds = rows.groupBy(set_id).agg(F.percentile_approx(value, probs, 20 * PARTS).alias("_bounds"))
    firsts = F.array(*[F.col("_bounds")[i - 1] for i in range(STEP, PARTS, STEP)])
    bounds = materialize(bounds.select(set_id, "_bounds", firsts.alias("_firsts")))
    beside = ["beside"] if "beside" in rows.columns else []
    columns = [set_id, value, "members", *(["amounts"] if amounts else []), *beside]

    def below(of: Column | str) -> Column:
        return F.size(F.filter(of, lambda b: b < F.col(value)))

    # two short searches for each row instead of one among all bounds
    rows = rows.join(F.broadcast(bounds), set_id).withColumn("_step", below("_firsts") * STEP)
    rows = rows.select(*columns, (F.col("_step") + below(F.slice("_bounds", F.col("_step") + 1, STEP - 1))).alias("_part"))
    counts = rows.select(set_id, "_part", *beside, F.explode("members").alias("member")).groupBy(set_id, "_part", *beside, "member").count()
    if beside:
        both = F.array_distinct(F.array("member", F.col("member") + F.col("beside")))
        counts = counts.select(set_id, "_part", F.explode(both).alias("member"), "count").groupBy(set_id, "_part", "member").agg(F.sum("count").alias("count"))
    group = Window.partitionBy(set_id, "member")
    before = F.sum("count").over(group.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    places = counts.select(set_id, "_part", F.struct("member", F.coalesce(before, F.lit(0)).alias("start"), F.sum("count").over(group).alias("n")).alias("_g"))
    # a part starts with a row without a value that holds its groups' first ranks and sizes
    heads = places.groupBy(set_id, "_part").agg(F.collect_list("_g").alias("_g")).select(
        set_id, "_part", F.col("_g.member").alias("members"), F.col("_g.start").alias("starts"), F.col("_g.n").alias("sizes")
    )
    # empty arrays, not nulls: Spark passes over all nulls of an array column again for each row that it hands to Python
    none = F.array().cast("array<long>")
    lined = rows.withColumns({"starts": none, "sizes": none}).unionByName(heads, allowMissingColumns=True)
    lined = lined.repartition(set_id, "_part").sortWithinPartitions(set_id, "_part", value)
    schema = f"{set_id} {dict(rows.dtypes)[set_id]}, member int, {value} double, _c long, lo long, n long" + (", _total double, _known long" if amounts else "")
    return lined.mapInArrow(_ranks_of_parts(set_id, value, tuple(group_counts), amounts), schema)


def _at_edges(place: np.ndarray, n: np.ndarray, q: int) -> np.ndarray:
    """Is x(place) one of the order statistics x(floor v_i) or x(floor v_i + 1) of a group of n?"""
    last = np.maximum(n - 1, 1)

    def lower(p: np.ndarray) -> np.ndarray:
        i = -(-p * q // last)
        return (i <= q) & (i * last < (p + 1) * q)

    return (n == 1) | lower(place) | ((place > 0) & lower(place - 1))


def _ranks_of_parts(set_id: str, value: str, group_counts: tuple[int, ...], amounts: bool) -> Callable:
    def ranks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        starts = sizes = None
        for batch in batches:
            sets, parts = (batch.column(c).to_numpy(zero_copy_only=False) for c in (set_id, "_part"))
            new = np.r_[True, (sets[1:] != sets[:-1]) | (parts[1:] != parts[:-1])] if len(sets) else np.zeros(0, bool)
            cuts = np.r_[np.flatnonzero(new), len(sets)]
            for a, b in zip(cuts[:-1], cuts[1:]):
                rows = batch.slice(a, b - a)
                if not rows.column(value)[0].is_valid:
                    head = [rows.column(c).slice(0, 1).flatten().to_numpy() for c in ("members", "starts", "sizes")]
                    starts, sizes = (np.zeros(head[0].max() + 1, dtype=np.int64) for _ in range(2))
                    starts[head[0]], sizes[head[0]] = head[1:]
                    rows = rows.slice(1)
                members = rows.column("members").flatten().to_numpy()
                if not len(members):
                    continue
                lengths = rows.column("members").value_lengths().to_numpy(zero_copy_only=False)
                lengths = lengths.astype(np.int64)
                values, twice = np.repeat(rows.column(value).to_numpy(zero_copy_only=False), lengths), np.zeros(0, dtype=np.int64)
                if "beside" in rows.schema.names:
                    beside = np.repeat(rows.column("beside").to_numpy(zero_copy_only=False), lengths).astype(members.dtype)
                    twice = np.flatnonzero(beside)
                    members, values = np.r_[members, members[twice] + beside[twice]], np.r_[values, values[twice]]
                order = np.argsort(members, kind="stable")
                m, v = members[order], values[order]
                first = np.flatnonzero(np.r_[True, m[1:] != m[:-1]])
                number = np.diff(np.r_[first, len(m)])
                place = np.arange(len(m)) + np.repeat(starts[m[first]] - first, number)
                starts[m[first]] += number
                n = sizes[m]
                edge = np.logical_or.reduce([_at_edges(place, n, q) for q in group_counts])
                if not amounts:
                    at, count, sums = np.flatnonzero(edge), np.ones(int(edge.sum()), dtype=np.int64), []
                else:
                    at = np.flatnonzero(edge | np.r_[True, edge[:-1] | (m[1:] != m[:-1])])
                    length = np.diff(np.r_[at, len(m)])
                    # a value equal to one at an edge may lie in another group than those between
                    side = np.where(v == np.repeat(v[at], length), 0, np.where(v == np.repeat(v[at + length - 1], length), 2, 1))
                    begins = np.zeros(len(m), dtype=bool)
                    begins[at] = True
                    at = np.flatnonzero(begins | np.r_[True, side[1:] != side[:-1]])
                    count = np.diff(np.r_[at, len(m)])
                    x = rows.column("amounts").flatten().to_numpy(zero_copy_only=False)
                    x = np.r_[x, x[twice]][order]
                    known = ~np.isnan(x)
                    sums = [np.add.reduceat(np.where(known, x, 0.0), at), np.add.reduceat(known.astype(np.int64), at)]
                columns = [m[at].astype(np.int32), v[at], count, place[at], n[at], *sums]
                names = [set_id, "member", value, "_c", "lo", "n", *(["_total", "_known"] if amounts else [])]
                one_set = pa.repeat(batch.column(set_id)[a], len(at))
                yield pa.RecordBatch.from_arrays([one_set, *[pa.array(c) for c in columns]], names)

    return ranks


def group_code(value: Column, edges: Column) -> Column:
    """Code of ``value`` given the ascending distinct ``edges``; null for one edge or a null value."""
    below = F.size(F.filter(edges, lambda e: e < value))
    return F.when((F.size(edges) > 1) & value.isNotNull(), F.greatest(below - 1, F.lit(0))).cast("int")


def with_quantile_groups(
    df: DataFrame, keys: Sequence[str], value: str, q: int, out: str = "grp", groups_bound: int | None = None
) -> DataFrame:
    """``df`` with the quantile group of ``value`` within each group of ``keys`` in column ``out``."""
    return with_codes(df, quantile_edges(df, keys, value, q, groups_bound), keys, value, q, out, groups_bound)


def with_codes(df: DataFrame, edges: DataFrame, keys: Sequence[str], value: str, q: int, out: str, groups_bound: int | None = None) -> DataFrame:
    """``df`` with the group of ``value`` by the given edges of ``q`` groups in column ``out``."""
    keys = list(keys)
    edges = edges.select(*keys, "edges")
    # an edges row holds at most q + 1 doubles besides its keys
    joined = df.join(_hint(edges, groups_bound, 64 + 8 * (q + 1)), keys, "left")
    return joined.withColumn(out, group_code(F.col(value), F.col("edges"))).drop("edges")


def approx_edges(df: DataFrame, keys: Sequence[str], value: str, q: int, accuracy: int = 100_000) -> DataFrame:
    """Approximate quantile edges at i/q from a mergeable sketch; end edges are the exact min and max.

    With ``accuracy`` A the rank of every inner edge is within n/A of the exact rank.
    """
    probs = [i / q for i in range(q + 1)]
    return df.where(F.col(value).isNotNull()).groupBy(*keys).agg(
        F.percentile_approx(value, probs, accuracy).alias("_approx"),
        F.min(value).alias("_min"),
        F.max(value).alias("_max"),
        F.count(F.lit(1)).alias("n"),
    )


def group_moments(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Count, mean, sample SD, min, max of ``value`` per group (partial aggregation, no sort)."""
    v = F.col(value)
    return df.where(v.isNotNull()).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(v).alias("mean"),
        F.stddev_samp(v).alias("sd"),
        F.min(v).alias("min"),
        F.max(v).alias("max"),
    )


def standardise(value: Column, mean: Column, sd: Column) -> Column:
    """(value - mean) / sd; null when sd is 0 or undefined."""
    return F.when(sd.isNotNull() & (sd != 0), (value - mean) / sd)
