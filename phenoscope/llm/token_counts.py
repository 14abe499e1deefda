"""Token counts of texts without encoding most of them.

A vocabulary string that alone encodes as one token is a whole token wherever it is a full
pre-token, because byte pairs never merge across pre-tokens. The set of these strings is worked out
from the vocabulary before any text is read. In the texts, a pre-token in the set counts one; only
the others run through the merges.
"""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phenoscope.llm.library_tokens import PieceTable, load, tokenizer_file
from phenoscope.llm.text_columns import with_text_columns
from phenoscope.sources.tables import read_table

MAX_TOKENS = 512


@lru_cache(maxsize=4)
def whole_tokens(path: str) -> frozenset[str]:
    """Vocabulary strings, in the tokenizer's byte alphabet, that encode alone as one token."""
    tokenizer = load(path)
    special = {t.content for t in tokenizer.get_added_tokens_decoder().values()}
    return frozenset(t for t in tokenizer.get_vocab() if t not in special and len(tokenizer.model.tokenize(t)) == 1)


@lru_cache(maxsize=4)
def _table(path: str) -> PieceTable:
    tokenizer, whole = load(path), whole_tokens(path)
    special = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
    split, merge = tokenizer.pre_tokenizer.pre_tokenize_str, tokenizer.model.tokenize

    def count(piece: str) -> int:
        if any(s in piece for s in special):
            return len(tokenizer.encode(piece, add_special_tokens=False).ids)
        return sum(1 if p in whole else len(merge(p)) for p, _ in split(piece))

    return PieceTable(lambda new: list(map(count, new)))


def with_token_counts(df: DataFrame, path: str, text_col: str = "text", max_tokens: int = MAX_TOKENS) -> DataFrame:
    """``df`` with n_bytes, n_tokens and over_limit (more than ``max_tokens`` tokens).

    ``path`` is a byte-level tokenizers file. Strings of special tokens inside a text count as those
    tokens, as in the library. A null or empty text has no bytes and no tokens; columns of ``df``
    with the new names are replaced; every row stays, repeated ones too.
    """

    def compute(texts: list[str]) -> dict[str, list]:
        return {"n_bytes": [len(t.encode()) for t in texts], "n_tokens": [sum(x) for x in _table(path).of(texts)]}

    out = with_text_columns(df, text_col, "n_bytes long, n_tokens long", compute)
    return out.withColumn("over_limit", F.col("n_tokens") > max_tokens)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document by the 50k byte-level vocabulary."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return with_token_counts(docs, tokenizer_file("byte_bpe_50k.json")).select("doc_id", "n_bytes", "n_tokens", "over_limit")
