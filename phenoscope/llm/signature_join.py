"""Exact groups of texts that share most of their word n-grams, by signature trees.

A text's set holds its different five-word shingles, and two texts link when 80 % of all their shingles are common.
No link is lost: every step leaves out only pairs whose largest possible overlap is too small.

1. Sets that overlap so much share a shingle among the first fifth of each, in any fixed order of all
   shingles. Texts are dealt into a bucket for each of those. The order puts shingles found in many texts last, so a
   widely copied passage makes no bucket of its own.
2. In each bucket, every text is compared with the one that has most company. This joins most groups of copies.
3. Buckets whose texts are then still in different groups are searched for the remaining links. Their texts become the
   leaves of trees; each node has the OR of the shingle bitmaps below it and the range of their set sizes. Two trees
   are walked down together, and a pair of nodes is left out as soon as no two texts below them can overlap enough.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phenoscope.llm.components import connected_components
from phenoscope.llm.near_duplicates import shingles
from phenoscope.llm.text_columns import with_text_columns
from phenoscope.session import materialize, stored
from phenoscope.sources.tables import read_table

PERCENT = 80
BITMAP = 256  # bytes of the shortest bitmap; longer ones have 4, 16, ... times as many, a bit for each shingle at least
FAN = 8  # nodes below each node of a tree
BLOCK = 1024  # texts of a bucket in one tree
PAIRS_AT_ONCE = 2048  # pairs of nodes with the shortest bitmaps that are opened together
PARTNERS = 1024  # texts compared with the same text in one go, about
COUNTED_TOGETHER = 4096  # texts over which frequent shingles are counted
FREQUENT_IN = 256  # a shingle of one in so many texts counts as frequent
KEY_BITS = 48  # buckets go by so many bits of a shingle: two in one bucket only add texts to compare
SENT = 1_000_000  # rows of ids that are sent to all tasks at most: 32 MB
MOST_FREQUENT = 1 << 18  # frequent shingles put last at most: 2 MB


def _frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Shingles that many of a few thousand texts have, with their number of texts."""

    def counted(sets: list[np.ndarray]) -> pa.RecordBatch:
        found, n = np.unique(np.concatenate(sets), return_counts=True)
        often = n >= max(8, len(sets) // FREQUENT_IN)
        return pa.RecordBatch.from_arrays([pa.array(found[often].view(np.int64)), pa.array(n[often])], ["shingle", "n"])

    held: list[np.ndarray] = []
    for batch in batches:
        for text in batch.column(0).to_pylist():
            held.append(shingles(text or ""))
            if len(held) == COUNTED_TOGETHER:
                yield counted(held)
                held = []
    if held:
        yield counted(held)


def frequent_shingles(docs: DataFrame) -> np.ndarray:
    """The shingles that come last in the order, sorted; they decide how fast texts are compared, never which ones link."""
    counts = docs.select("text").mapInArrow(_frequent, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    top = counts.orderBy(F.desc("n"), "shingle").limit(MOST_FREQUENT).select("shingle").toPandas()
    return np.sort(top["shingle"].to_numpy(np.int64).view(np.uint64))


def first_shingles(found: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Keys, in the order of all shingles, of the part of a set in which it shares one with every set that it links with."""
    n = len(found) - -(-PERCENT * len(found) // 100) + 1
    late = last[np.minimum(np.searchsorted(last, found), len(last) - 1)] == found if len(last) else np.zeros(len(found), bool)
    keys = found >> np.uint64(64 - KEY_BITS)
    return np.concatenate([keys[~late][:n], keys[late][:n] | np.uint64(1 << KEY_BITS)])[:n]


def bitmap(found: np.ndarray) -> np.ndarray:
    """One bit for each shingle; different shingles may have the same one."""
    width = BITMAP
    while 8 * width < len(found):
        width *= 4
    bits = np.zeros(8 * width, np.uint8)
    bits[found % np.uint64(len(bits))] = 1
    return np.packbits(bits)


def as_words(bitmaps: list[bytes], width: int) -> np.ndarray:
    """Rows of 64-bit words; the parts of longer bitmaps are laid over each other."""
    whole = [np.frombuffer(b, np.uint64) for b in bitmaps]
    return np.stack([b if b.nbytes == width else np.bitwise_or.reduce(b.reshape(-1, width // 8)) for b in whole])


def _signed(last: np.ndarray):
    def signed(texts: list[str]) -> dict[str, list]:
        out: dict[str, list] = {"n_shingles": [], "set_key": [], "firsts": [], "bits": []}
        for text in texts:
            found = shingles(text)
            out["n_shingles"].append(len(found))
            out["set_key"].append(xxhash.xxh3_128_digest(found.tobytes()) if len(found) else None)
            out["firsts"].append(first_shingles(found, last).view(np.int64) if len(found) else None)
            out["bits"].append(bitmap(found).tobytes() if len(found) else None)
        return out

    return signed


class Trees:
    """Signature trees over rows sorted by tree; each level is a set of arrays with an entry for each node."""

    def __init__(self, tree: np.ndarray, size: np.ndarray, group: np.ndarray, surplus: np.ndarray, bits: np.ndarray):
        set_bits = np.bitwise_count(bits).sum(axis=1, dtype=np.int64)
        # low and high: least and greatest size; spare: shingles of a set that share a bit with others of it
        level = {"tree": tree, "low": size, "high": size, "spare": size - set_bits, "first": group, "last": group, "surplus": surplus, "bits": bits}
        self.levels = [level]
        while len(level["tree"]) > len(np.unique(level["tree"])):
            tree = level["tree"]
            at = np.arange(len(tree))
            begin = np.maximum.accumulate(np.where(np.r_[True, tree[1:] != tree[:-1]], at, 0))
            starts = np.flatnonzero((at - begin) % FAN == 0)
            joins = {"tree": np.minimum, "low": np.minimum, "high": np.maximum, "spare": np.maximum, "first": np.minimum, "last": np.maximum, "surplus": np.minimum, "bits": np.bitwise_or}
            level = {name: join.reduceat(level[name], starts, axis=0) for name, join in joins.items()}
            level["from"], level["to"] = starts, np.r_[starts[1:], len(tree)]
            self.levels.append(level)

    def possible(self, depth: int, u: np.ndarray, v: np.ndarray) -> np.ndarray:
        """Pairs of nodes below which two sets of different groups may link."""
        level = self.levels[depth]
        low, high = level["low"], level["high"]
        fits = (100 * high[u] >= PERCENT * low[v]) & (100 * high[v] >= PERCENT * low[u])
        fits &= (level["first"][u] != level["last"][v]) | (level["last"][u] != level["first"][v])
        fits &= level["surplus"][u] + level["surplus"][v] <= 0
        u, v = u[fits], v[fits]
        a, b = level["bits"][u], level["bits"][v]
        if depth:
            overlap = np.bitwise_count(a & b).sum(axis=1, dtype=np.int64) + np.minimum(level["spare"][u], level["spare"][v])
        else:
            overlap = (low[u] + low[v] - np.bitwise_count(a ^ b).sum(axis=1, dtype=np.int64)) // 2
        fits[fits] = (100 + PERCENT) * overlap >= PERCENT * (low[u] + low[v])
        return fits

    def pairs(self, u: np.ndarray, v: np.ndarray, depth: int | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of rows that may link, from pairs of roots on; a root paired with itself gives each pair once."""
        depth = len(self.levels) - 1 if depth is None else depth
        fits = self.possible(depth, u, v) if depth else self.possible(0, u, v) & (u != v)
        u, v = u[fits], v[fits]
        if not depth:
            yield u, v
            return
        begin, end = self.levels[depth]["from"], self.levels[depth]["to"]
        i, j = np.divmod(np.arange(FAN * FAN), FAN)
        at_once = max(1, PAIRS_AT_ONCE * BITMAP // self.levels[0]["bits"][0].nbytes)
        for at in range(0, len(u), at_once):
            x, y = u[at : at + at_once, None], v[at : at + at_once, None]
            below_x, below_y = begin[x] + i, begin[y] + j
            there = (below_x < end[x]) & (below_y < end[y]) & ((x != y) | (below_x <= below_y))
            yield from self.pairs(below_x[there], below_y[there], depth - 1)


def _candidates(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of nodes that may link, for each bucket and pair of its blocks (x, y); rows come sorted by these and size."""

    def searched(table: pa.Table) -> Iterator[pa.RecordBatch]:
        widths = table.column("width").to_numpy()
        for width in np.unique(widths).tolist():
            names = ("key", "x", "y", "block", "node", "component", "n_shingles", "surplus")
            part = table.filter(pa.array(widths == width))
            key, x, y, block, node, group, size, surplus = (part.column(c).to_numpy() for c in names)
            new = np.r_[True, (key[1:] != key[:-1]) | (x[1:] != x[:-1]) | (y[1:] != y[:-1])]
            tree = np.cumsum(new | np.r_[True, block[1:] != block[:-1]]) - 1
            trees = Trees(tree, size, group, surplus, as_words(part.column("bits").to_pylist(), width))
            own = np.r_[True, tree[1:] != tree[:-1]]
            roots, within, one = tree[own], np.cumsum(new)[own], (x == y)[own]
            two = np.flatnonzero(within[1:] == within[:-1])
            for u, v in trees.pairs(np.r_[roots[one], roots[two]], np.r_[roots[one], roots[two + 1]]):
                a, b = node[u], node[v]
                yield pa.RecordBatch.from_arrays([pa.array(np.maximum(a, b)), pa.array(np.minimum(a, b))], ["a", "b"])

    held: list[pa.RecordBatch] = []
    for batch in rows:
        if not batch.num_rows:
            continue
        held.append(batch)
        table = pa.Table.from_batches(held)
        key, x, y = (table.column(c).to_numpy() for c in ("key", "x", "y"))
        open_from = int(np.argmax((key == key[-1]) & (x == x[-1]) & (y == y[-1])))
        if open_from:
            yield from searched(table.slice(0, open_from))
            held = table.slice(open_from).to_batches()
    if held:
        yield from searched(pa.Table.from_batches(held))


def _linked(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs that link; rows come sorted, each text b before the texts that it is compared with."""
    group, bases = None, []
    for batch in rows:
        found = []
        for id_, b, part, text in zip(*(batch.column(c).to_pylist() for c in ("id", "b", "part", "text"))):
            if (b, part) != group:
                group, bases = (b, part), []
            mine = shingles(text or "")
            if id_ == b:
                bases.append(mine)
                continue
            common = [len(np.intersect1d(mine, base, assume_unique=True)) for base in bases]
            if any(100 * c >= PERCENT * (len(mine) + len(base) - c) for c, base in zip(common, bases)):
                found.append((id_, b))
        yield pa.RecordBatch.from_arrays([pa.array([f[i] for f in found], pa.int64()) for i in (0, 1)], ["a", "b"])


def _links(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (a, b) of nodes whose full sets link; a text with very many partners goes to several tasks."""
    pairs = materialize(pairs.distinct())
    parts = pairs.groupBy("b").agg(F.ceil(F.count("*") / PARTNERS).cast("int").alias("parts"))
    partners = pairs.join(parts, "b").select(F.col("a").alias("id"), "b", F.pmod(F.hash("a"), "parts").alias("part"))
    bases = parts.select(F.col("b").alias("id"), "b", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    wanted = bases.unionByName(partners)
    # few ids go to where the texts are; else both are dealt by id
    wanted = F.broadcast(wanted) if 2 * pairs.count() + 1 <= SENT else wanted
    rows = wanted.join(texts, F.col("id") == F.col("node")).select("id", "b", "part", "text")
    rows = rows.withColumn("other", F.col("id") != F.col("b"))
    grouped = rows.repartition("b", "part").sortWithinPartitions("b", "part", "other").select("id", "b", "part", "text")
    return materialize(grouped.mapInArrow(_linked, "a long, b long"))


def _buckets(nodes: DataFrame) -> DataFrame:
    """(key, node, n, surplus) for each shingle that comes first in several sets; of buckets with the same nodes the first is kept.

    Two sets that link differ in few shingles, so few of either come before the first that they share.
    ``surplus`` is above zero for a set with more than its part of these: that of two sets adds up to zero at most.
    """
    surplus = ((100 + PERCENT) * F.col("pos") - (100 - PERCENT) * F.col("n_shingles")).cast("int").alias("surplus")
    keyed = nodes.select("node", "n_shingles", F.posexplode("firsts").alias("pos", "key")).select("node", "key", surplus)
    shared = keyed.groupBy("key").agg(F.count("*").alias("n"), F.min("surplus").alias("least")).where("n > 1")
    rows = stored(keyed.join(shared, "key").where("surplus + least <= 0").select("key", "node", "n", "surplus"), "buckets")
    held = rows.groupBy("key").agg(F.bit_xor(F.xxhash64("node")).alias("held"), F.min("node").alias("low"), F.first("n").alias("n"))
    return rows.join(held.groupBy("held", "low", "n").agg(F.min("key").alias("key")).select("key"), "key")


def _with_centres(buckets: DataFrame, nodes: DataFrame) -> DataFrame:
    """The pairs (a, b) of a bucket's nodes and its node with most company, if their bitmaps allow a link."""
    company = buckets.groupBy("node").agg(F.sum("n").alias("company"))
    known = buckets.select("key", "node").join(company, "node")
    centres = known.groupBy("key").agg(F.max(F.struct("company", "node")).alias("centre")).select("key", F.col("centre.node").alias("b"))
    pairs = known.join(centres, "key").where("node <> b").select(F.col("node").alias("a"), "b").distinct()
    signed = lambda id_: nodes.select(F.col("node").alias(id_), F.struct("n_shingles", "bits").alias(f"of_{id_}"))
    return pairs.join(signed("a"), "a").join(signed("b"), "b").mapInArrow(_allowed, "a long, b long")


def _allowed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        (size_a, bits_a), (size_b, bits_b) = ((c.field("n_shingles").to_numpy(), c.field("bits").to_pylist()) for c in (batch.column("of_a"), batch.column("of_b")))
        widths = np.array([min(len(a), len(b)) for a, b in zip(bits_a, bits_b)], np.int64)
        fits = np.zeros(batch.num_rows, bool)
        for width in np.unique(widths).tolist():
            rows = np.flatnonzero(widths == width)
            at = np.arange(2 * len(rows))
            words = as_words([side[i] for side in (bits_a, bits_b) for i in rows], width)
            trees = Trees(at, np.r_[size_a[rows], size_b[rows]], at, np.zeros(len(at), np.int64), words)
            fits[rows] = trees.possible(0, at[: len(rows)], at[len(rows) :])
        yield batch.filter(pa.array(fits)).select(["a", "b"])


def _across(buckets: DataFrame, groups: DataFrame, nodes: DataFrame) -> DataFrame:
    """The pairs (a, b) that may link, of nodes in one bucket and different groups."""
    placed = buckets.join(groups.withColumnRenamed("id", "node"), "node", "left")
    placed = placed.select("key", "node", "surplus", F.coalesce("component", "node").alias("component"))
    mixed = placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("n"))
    mixed = mixed.where("low < high").select("key", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks"))
    rows = placed.join(mixed, "key").withColumn("block", F.pmod(F.hash("node"), "blocks"))
    rows = rows.withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    rows = rows.select("key", "node", "surplus", "component", "block", F.least("block", "with").alias("x"), F.greatest("block", "with").alias("y"))
    rows = rows.join(nodes.select("node", "n_shingles", "bits"), "node")
    # trees have bitmaps of one length; a set that may link with some of a shorter length joins those as well
    own = F.octet_length("bits")
    shorter = (own > BITMAP) & (PERCENT * F.col("n_shingles") <= 100 * 8 * own / 4)
    rows = rows.withColumn("width", F.explode(F.when(shorter, F.array(own, (own / 4).cast("int"))).otherwise(F.array(own))))
    rows = rows.repartition("key", "x", "y").sortWithinPartitions("key", "x", "y", "block", "n_shingles")
    return rows.mapInArrow(_candidates, "a long, b long")


def with_links(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id) for each row of ``docs`` (doc_id, text).

    component_id is the smallest doc_id that links lead to. Rows with one doc_id count as one document. A document
    without words (null, empty or blank text) links with none and is its own group. A row without doc_id is
    not compared and has no component_id.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    made = "n_shingles long, set_key binary, firsts array<long>, bits binary"
    signed = stored(with_text_columns(docs, "text", made, _signed(frequent_shingles(docs))).drop("text"), "signed")
    named = signed.where("doc_id is not null and set_key is not null")
    # documents with equal sets are one node, named by the smallest of their ids
    member = materialize(named.select("doc_id", "set_key").join(named.groupBy("set_key").agg(F.min("doc_id").alias("node")), "set_key"))
    nodes = named.join(member.where("doc_id = node").select("set_key", "node").distinct(), "set_key").where("doc_id = node")
    buckets = materialize(_buckets(nodes.select("node", "n_shingles", "firsts")))
    nodes = stored(nodes.select("node", "n_shingles", "bits"), "nodes")
    texts = docs.select(F.col("doc_id").alias("node"), "text")

    links = _links(_with_centres(buckets, nodes), texts)
    links = links.unionByName(_links(_across(buckets, connected_components(links), nodes), texts))
    groups = connected_components(links.unionByName(member.select(F.col("doc_id").alias("a"), F.col("node").alias("b"))))
    out = signed.select("doc_id", "n_shingles").join(groups.withColumnRenamed("id", "doc_id"), "doc_id", "left")
    return out.select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def document_links(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share most of their shingles."""
    return with_links(read_table(spark, folder, "documents"))
