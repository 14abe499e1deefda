"""Text quality from how well two zstandard dictionaries compress a text.

One dictionary is trained on good and one on bad labelled text. A text that the bad dictionary
compresses better resembles bad text. The difference of the compressed sizes, divided by their sum, and
the share that the text keeps without a dictionary (little if it repeats itself) go through a logistic
curve fitted on labelled texts that neither dictionary has seen, which makes the score a probability.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from phenoscope.llm.text_columns import with_text_columns
from phenoscope.sources.tables import read_table

THRESHOLD = 0.3
HELD_OUT_OF = 5
MAX_LABELLED = 4000  # labelled texts of each class that a fit reads at most
DICTIONARY_BYTES = 64 << 10
MAX_LABELLED_CHARS = 40_000  # longer texts are scored like all others, but no fit reads them
CHARS_AT_ONCE = 2000  # a text is compressed in stretches, so that its own repeats don't outweigh the dictionary
LEVEL = 3


@dataclass(frozen=True)
class QualityModel:
    """Two dictionaries and the weights of the logistic curve; a few hundred kilobytes at most."""

    good: bytes
    bad: bytes
    weights: tuple[float, ...]

    def score(self, texts: list[str]) -> np.ndarray:
        x = features(self.good, self.bad, texts)
        return 1 / (1 + np.exp(-np.clip(x @ np.array(self.weights), -30, 30)))


@lru_cache(maxsize=4)
def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    known = zstandard.ZstdCompressionDict(dictionary)
    known.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(dict_data=known, write_content_size=False, write_dict_id=False)


@lru_cache(maxsize=1)
def _plain() -> zstandard.ZstdCompressor:
    return zstandard.ZstdCompressor(level=LEVEL, write_content_size=False)


def _size(compressor: zstandard.ZstdCompressor, text: str) -> int:
    return sum(len(compressor.compress(text[i : i + CHARS_AT_ONCE].encode())) for i in range(0, len(text), CHARS_AT_ONCE))


def features(good: bytes, bad: bytes, texts: list[str]) -> np.ndarray:
    """For each text: 1, the normalised size difference, the share kept without a dictionary, both squared, and 1 / length."""
    by_good, by_bad = _compressor(good), _compressor(bad)
    a = np.array([_size(by_good, t) for t in texts], float) + 1
    b = np.array([_size(by_bad, t) for t in texts], float) + 1
    n = np.array([len(t.encode()) for t in texts], float) + 20
    alone = np.array([_size(_plain(), t) for t in texts], float)
    difference, share = 10 * (b - a) / (a + b), alone / n
    return np.column_stack([np.ones(len(texts)), difference, share, difference**2, share**2, 20 / n])


def fit(texts: list[str], good: list[bool], first_half: list[bool]) -> QualityModel:
    """Dictionaries from the texts of the first half, the curve from the others.

    With too little text for a dictionary, or only one class, the score is the share of good texts.
    """
    share = (sum(good) + 1) / (len(good) + 2)
    flat = (float(np.log(share / (1 - share))), 0.0, 0.0, 0.0, 0.0, 0.0)
    stretches = lambda kind: [t[i : i + CHARS_AT_ONCE].encode() for t, g, h in zip(texts, good, first_half) if h and g == kind for i in range(0, len(t), CHARS_AT_ONCE)]
    try:
        a, b = (zstandard.train_dictionary(DICTIONARY_BYTES, stretches(k)).as_bytes() for k in (True, False))
    except (zstandard.ZstdError, ValueError):
        return QualityModel(b"", b"", flat)
    rest = [(t, g) for t, g, h in zip(texts, good, first_half) if not h]
    if len({g for _, g in rest}) < 2:
        return QualityModel(a, b, flat)
    x, y = features(a, b, [t for t, _ in rest]), np.array([g for _, g in rest], float)
    w = np.zeros(x.shape[1])
    ridge = 1e-2 * np.eye(len(w))
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (y - p) - ridge @ w)
        w += step
        if np.abs(step).max() < 1e-8:
            break
    return QualityModel(a, b, tuple(map(float, w)))


def held_out(doc_id: Column) -> Column:
    """True for the fifth of the documents that no fit may learn from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % HELD_OUT_OF == 0, F.lit(False))


def fit_on_labels(docs: DataFrame, labels: DataFrame, most: int = MAX_LABELLED) -> QualityModel:
    """Model from labelled documents outside the held-out fifth, ``most`` of each class at most.

    ``labels`` has doc_id and quality (1 good, 0 bad). A document with both labels, or none, is left
    out, and so are those of more than MAX_LABELLED_CHARS. The texts of the chosen documents are the
    only thing that reaches the driver.
    """
    known = labels.where(F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id"))).groupBy("doc_id")
    known = known.agg(F.min("quality").alias("quality"), F.max("quality").alias("most")).where("quality = most")
    by_hash = [F.xxhash64("doc_id"), F.col("doc_id")]
    chosen = known.where("quality = 1").orderBy(*by_hash).limit(most).unionByName(known.where("quality = 0").orderBy(*by_hash).limit(most))
    chosen = chosen.select(F.col("doc_id").alias("_id"), "quality")
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("_id"))
    rows = rows.where(F.coalesce(F.length("text"), F.lit(0)) <= MAX_LABELLED_CHARS)
    rows = sorted(rows.select("doc_id", "quality", "text", F.crc32(F.col("doc_id").cast("string")) % HELD_OUT_OF <= 2).collect(), key=lambda r: (r[0], r[2] or ""))
    return fit([r[2] or "" for r in rows], [r[1] == 1 for r in rows], [r[3] for r in rows])


def with_quality(df: DataFrame, model: QualityModel, text_col: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """``df`` with score (0 to 1, higher: good text likelier) and predicted (1 from ``threshold`` on).

    Only the text counts. Null and empty texts get the score of an empty text; every row stays;
    columns of ``df`` with the new names are replaced.
    """
    out = with_text_columns(df, text_col, "score double", lambda texts: {"score": model.score(texts)})
    return out.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, with the mark of the documents kept out of the fit."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = fit_on_labels(docs, read_table(spark, folder, "labels"))
    return with_quality(docs, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents whose predicted quality is 1, in their own columns; the model is fitted on the folder's labels.

    Null and empty texts are judged as an empty text, repeated rows each.
    """
    model = fit_on_labels(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
    whole = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_document")
    return with_quality(docs.select(whole, "text"), model).where("predicted = 1").select("_document.*")
