"""Groups of near-duplicate documents by MinHash.

Documents are compared by their sets of five-word shingles and linked from a Jaccard similarity of
0.75 on. Minima under many universal hash functions, taken in bands, bring likely pairs together;
signatures sort out most false ones, the full sets decide, and connected components make the groups.

A group of copies can hold a large part of the corpus, so pairs within a bucket are not listed
outright. Documents with equal sets become one node. Each node is first compared with the
most central node of each of its buckets, which joins most groups. Only buckets whose nodes are then
still in different groups have their remaining pairs compared, across groups and in blocks.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phenoscope.llm.components import connected_components
from phenoscope.llm.text_columns import with_text_columns
from phenoscope.session import checkpoint_dir, materialize
from phenoscope.sources.tables import read_table

WORDS = 5
PERCENT = 75
# 50 bands of 5 minima: a pair at similarity 0.75 shares no band with a chance of about 1 in 800,000.
BANDS, ROWS = 50, 5
MINIMA = 500  # the bands use the first half
# Signatures keep four bits of each minimum, so one in 16 unequal minima looks equal. Pairs at the least
# similarity agree in ALIKE of the minima; those four standard errors below it are still compared in full.
ALIKE = PERCENT / 100 + (1 - PERCENT / 100) / 16
LEAST_ALIKE = ALIKE - 4 * (ALIKE * (1 - ALIKE) / MINIMA) ** 0.5
# Minima of a small set are few different values, so their agreement varies more than that. Two sets of at
# most FEW shingles are compared by the shingles themselves; a set under 48 resembles no larger one enough.
FEW = 64
BLOCK = 1024  # nodes of a bucket that are compared with as many others at a time
BASES = 64  # documents that others are compared with in one go, about
COMPARED = 1024  # others in one go, about

_random = np.random.default_rng(5)
PLACES = _random.integers(0, 2**63, WORDS, dtype=np.uint64) | np.uint64(1)
FACTORS = _random.integers(0, 2**32, (MINIMA, 1), dtype=np.uint32) | np.uint32(1)
OFFSETS = _random.integers(0, 2**32, (MINIMA, 1), dtype=np.uint32)
IN_BAND = _random.integers(0, 2**63, ROWS, dtype=np.uint64) | np.uint64(1)


def shingles(text: str) -> np.ndarray:
    """Sorted distinct hashes of the five-word runs, A-Z lower-cased; fewer words make one run."""
    words = text.encode().lower().split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    runs = len(words) - WORDS + 1
    if runs < 1:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(words))], np.uint64) if words else hashes
    total = hashes[:runs] * PLACES[0]
    for i in range(1, WORDS):
        total += hashes[i : i + runs] * PLACES[i]
    return np.unique(total)


def minima(hashes: np.ndarray) -> np.ndarray:
    """Smallest value of a set under each hash function."""
    high = (hashes >> np.uint64(32)).astype(np.uint32)
    low = np.full(len(FACTORS), 2**32 - 1, np.uint32)
    for start in range(0, len(high), 512):
        np.minimum(low, (FACTORS * high[start : start + 512] + OFFSETS).min(axis=1), out=low)
    return low


def _signed(texts: list[str]) -> dict[str, list]:
    out: dict[str, list] = {"n_shingles": [], "set_key": [], "bands": [], "signature": [], "few": []}
    for text in texts:
        found = shingles(text)
        out["n_shingles"].append(len(found))
        out["set_key"].append(xxhash.xxh3_128_digest(found.tobytes()) if len(found) else None)
        low = minima(found)
        keys = (low[: BANDS * ROWS].reshape(BANDS, ROWS) * IN_BAND).sum(axis=1, dtype=np.uint64) * np.uint64(BANDS) + np.arange(BANDS, dtype=np.uint64)
        out["bands"].append(keys.view(np.int64) if len(found) else None)
        out["signature"].append(signature(low, keys) if len(found) else None)
        out["few"].append((found >> np.uint64(32)).astype("<u4").tobytes() if 0 < len(found) <= FEW else None)
    return out


def signature(low: np.ndarray, keys: np.ndarray) -> bytes:
    """Four bits of each minimum, then 16 bits of each band's key."""
    bits = low.astype(np.uint8) & 15
    return (bits[::2] | bits[1::2] << 4).tobytes() + (keys >> np.uint64(48)).astype("<u2").tobytes()


def _signatures(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, MINIMA // 2 + 2 * BANDS)


def agreement(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For rows of signatures: the share of equal minima, and which bands are equal."""
    differ = a ^ b
    minima, keys = differ[:, : MINIMA // 2], differ[:, MINIMA // 2 :]
    equal = np.stack([minima & 15 == 0, minima >> 4 == 0], axis=2).reshape(-1, MINIMA)
    bands = equal[:, : BANDS * ROWS].reshape(-1, BANDS, ROWS).all(axis=2) & (keys.reshape(-1, BANDS, 2) == 0).all(axis=2)
    return equal.mean(axis=1), bands


def _small_sets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Half of each shingle's hash, a row for each set, and which places of the rows are used: none for large sets."""
    held = [s or b"" for s in column.to_pylist()]
    used = np.arange(FEW) < np.array([len(s) // 4 for s in held], np.int64)[:, None]
    sets = np.zeros(used.shape, np.uint64)
    sets[used] = np.frombuffer(b"".join(held), "<u4")
    return sets, used


def _alike(same: np.ndarray, common: np.ndarray, n_a: np.ndarray, n_b: np.ndarray) -> np.ndarray:
    """Pairs to compare in full: by common shingles if both sets are small (sizes above 0), else by equal minima.

    Half hashes can only add to the common shingles, so no similar pair of small sets is left out.
    """
    return np.where((n_a > 0) & (n_b > 0), 100 * common >= PERCENT * (n_a + n_b - common), same >= LEAST_ALIKE)


def _similar_signatures(pairs: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in pairs:
        same, _ = agreement(_signatures(batch.column("sa")), _signatures(batch.column("sb")))
        (a, in_a), (b, in_b) = _small_sets(batch.column("fa")), _small_sets(batch.column("fb"))
        pair = np.arange(len(a), dtype=np.uint64)[:, None] << np.uint64(32)
        common = (np.isin(a | pair, (b | pair)[in_b]) & in_a).sum(axis=1)
        yield batch.filter(pa.array(_alike(same, common, in_a.sum(axis=1), in_b.sum(axis=1)))).select(["a", "b"])


def _similar_in_bucket(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of similar signatures from different groups, for each pair of blocks of a bucket.

    Rows come sorted by bucket and pair of blocks (x, y). A pair of nodes that shares several bands
    is given for the first of them only.
    """
    held: list[pa.RecordBatch] = []

    def pairs(table: pa.Table) -> Iterator[pa.RecordBatch]:
        key, x, y, band, block, node, group = (table.column(c).to_numpy() for c in ("key", "x", "y", "band", "block", "node", "component"))
        signed = _signatures(table.column("signature").combine_chunks())
        small, used = _small_sets(table.column("few"))
        sizes = used.sum(axis=1)
        starts = np.flatnonzero(np.r_[True, (key[1:] != key[:-1]) | (x[1:] != x[:-1]) | (y[1:] != y[:-1])])
        for start, end in zip(starts, np.r_[starts[1:], len(key)]):
            low = np.arange(start, end)[block[start:end] == x[start]]
            high = np.arange(start, end)[block[start:end] == y[start]]
            found = []
            for i in low:
                at = high[(group[high] != group[i]) & ((node[high] < node[i]) | (x[start] != y[start]))]
                same, bands = agreement(signed[at], signed[i : i + 1])
                common = (np.isin(small[at], small[i][used[i]]) & used[at]).sum(axis=1) if sizes[i] else np.zeros(len(at), np.int64)
                near = _alike(same, common, sizes[at], sizes[i]) & (bands.argmax(axis=1) == band[i])
                found += [(node[i], node[j]) for j in at[near]]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array([max(f) for f in found], pa.int64()), pa.array([min(f) for f in found], pa.int64())], ["a", "b"])

    for batch in rows:
        if not batch.num_rows:
            continue
        held.append(batch)
        table = pa.Table.from_batches(held)
        key, x, y = (table.column(c).to_numpy() for c in ("key", "x", "y"))
        open_from = int(np.argmax((key == key[-1]) & (x == x[-1]) & (y == y[-1])))
        if open_from:
            yield from pairs(table.slice(0, open_from))
            held = table.slice(open_from).to_batches()
    if held:
        yield from pairs(pa.Table.from_batches(held))


def _confirmed(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs that hold on full sets; a group of rows starts with the few texts that the others are compared with."""
    group, bases = None, {}
    for batch in rows:
        found = []
        for id_, block, part, against, text in zip(*(batch.column(c).to_pylist() for c in ("id", "block", "part", "against", "text"))):
            if (block, part) != group:
                group, bases = (block, part), {}
            mine = shingles(text or "")
            if against is None:
                bases.setdefault(id_, []).append(mine)
                continue
            for base in against:
                for theirs in bases.get(base, ()):
                    common = len(np.intersect1d(mine, theirs, assume_unique=True))
                    if 100 * common >= PERCENT * (len(mine) + len(theirs) - common):
                        found.append((id_, base))
                        break
        yield pa.RecordBatch.from_arrays([pa.array([f[i] for f in found], pa.int64()) for i in (0, 1)], ["a", "b"])


def _similar(pairs: DataFrame, signatures: DataFrame) -> DataFrame:
    """The pairs (a, b) of nodes whose signatures are similar."""
    signed = pairs.join(signatures.select(F.col("node").alias("a"), F.col("signature").alias("sa"), F.col("few").alias("fa")), "a")
    signed = signed.join(signatures.select(F.col("node").alias("b"), F.col("signature").alias("sb"), F.col("few").alias("fb")), "b")
    return signed.select("a", "b", "sa", "sb", "fa", "fb").mapInArrow(_similar_signatures, "a long, b long")


def _links(near: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs (a, b) of documents whose full shingle sets are similar enough.

    The documents b are dealt into small blocks, so a text meets all its partners of a block at once.
    """
    near = materialize(near)
    blocks = 1 + near.select("b").distinct().count() // BASES
    dealt = near.withColumn("block", F.pmod(F.xxhash64("b"), F.lit(blocks)))
    rows = dealt.groupBy("a", "block").agg(F.collect_set("b").alias("against"))
    parts = rows.groupBy(F.col("block").alias("_block")).agg(F.ceil(F.count("*") / COMPARED).alias("parts"))
    rows = rows.join(parts, F.col("block") == F.col("_block")).select(
        F.col("a").alias("id"), "block", F.pmod(F.xxhash64("a"), F.col("parts")).alias("part"), "against"
    )
    used = dealt.select("b", "block").distinct().join(parts, F.col("block") == F.col("_block"))
    used = used.select(F.col("b").alias("id"), "block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"))
    used = used.withColumn("against", F.expr("cast(null AS array<bigint>)"))
    texts = rows.unionByName(used).join(docs, F.col("id") == F.col("doc_id")).select("id", "block", "part", "against", "text")
    texts = texts.withColumn("other", F.col("against").isNotNull())
    grouped = texts.repartition("block", "part").sortWithinPartitions("block", "part", "other")
    return materialize(grouped.mapInArrow(_confirmed, "a long, b long"))


def _pairs_with_centres(buckets: DataFrame) -> DataFrame:
    """Each node of a bucket with the bucket's node that has most company over all its buckets.

    The text that a group of copies was made from resembles each copy more than they do one another,
    so it shares most bands with the others and is the one to compare them with.
    """
    company = buckets.groupBy("node").agg(F.sum("n").alias("company"))
    known = buckets.select("key", "node").join(company, "node")
    centres = known.groupBy("key").agg(F.max(F.struct("company", "node")).alias("centre")).select("key", F.col("centre.node").alias("b"))
    return known.join(centres, "key").where("node <> b").select(F.col("node").alias("a"), "b").distinct()


def _similar_across(buckets: DataFrame, groups: DataFrame, signatures: DataFrame) -> DataFrame:
    """The pairs (a, b) of nodes that share a bucket, have similar signatures and are in different groups."""
    placed = buckets.join(groups.withColumnRenamed("id", "node"), "node", "left")
    placed = placed.select("key", "band", "node", F.coalesce("component", "node").alias("component"))
    mixed = placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("n"))
    mixed = mixed.where("low < high").select("key", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks"))
    rows = placed.join(mixed, "key").withColumn("block", F.pmod(F.hash("node"), F.col("blocks")))
    rows = rows.join(signatures, "node")
    # a row goes to every pair of blocks (x, y) that its own block is part of
    rows = rows.withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    rows = rows.select("*", F.least("block", "with").alias("x"), F.greatest("block", "with").alias("y")).drop("with", "blocks")
    rows = rows.repartition("key", "x", "y").sortWithinPartitions("key", "x", "y")
    return rows.mapInArrow(_similar_in_bucket, "a long, b long")


def with_groups(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for each row of ``docs`` (doc_id, text).

    component_id is the smallest doc_id that links lead to. Rows with one doc_id count as one
    document. A document without words (null, empty or blank text) links with none and is its own
    group. A row without doc_id is not compared: it is kept, without component_id.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    made = "n_shingles long, set_key binary, bands array<long>, signature binary, few binary"
    signed = materialize(with_text_columns(docs, "text", made, _signed).select("doc_id", "n_shingles", "set_key", "bands", "signature", "few"))
    named = signed.where("doc_id is not null and set_key is not null")
    first = named.groupBy("set_key").agg(F.min(F.struct("doc_id", "bands", "signature", "few")).alias("first"))
    nodes = materialize(first.select("set_key", F.col("first.doc_id").alias("node"), "first.bands", "first.signature", "first.few"))
    signatures = nodes.select("node", "signature", "few")
    member = named.select("doc_id", "set_key").join(nodes.select("set_key", "node"), "set_key").select("doc_id", "node")

    keyed = nodes.select("node", F.posexplode("bands").alias("band", "key"))
    shared = keyed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    buckets = materialize(keyed.join(shared, "key"))
    links = _links(_similar(_pairs_with_centres(buckets), signatures), docs)
    links = links.unionByName(_links(_similar_across(buckets, connected_components(links), signatures), docs))
    # a document whose rows have different texts is a member of several nodes, which it links
    groups = connected_components(links.unionByName(member.select(F.col("doc_id").alias("a"), F.col("node").alias("b"))))

    out = signed.select("doc_id", "n_shingles").join(groups.withColumnRenamed("id", "doc_id"), "doc_id", "left")
    out = out.withColumn("component_id", F.coalesce("component", "doc_id"))
    return out.select("doc_id", "n_shingles", "component_id", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups over all documents."""
    return with_groups(read_table(spark, folder, "documents"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One row of each near-duplicate group, the first as the rows are stored.

    Rows count by themselves, so repeated rows of a document and copies without doc_id go as well. They
    are written with a number first: one made anew at each read could differ.
    """
    path = f"{checkpoint_dir(spark).rstrip('/')}/numbered-{uuid.uuid4().hex[:12]}"
    whole = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_document")
    docs.select(whole, F.monotonically_increasing_id().alias("_row")).write.option("compression", "zstd").parquet(path)
    rows = spark.read.parquet(path)
    groups = with_groups(rows.select(F.col("_row").alias("doc_id"), "_document.text"))
    gone = groups.where(~F.col("kept")).select(F.col("doc_id").alias("_gone"))
    return rows.join(gone, F.col("_row") == F.col("_gone"), "left_anti").select("_document.*")
