"""Document fingerprints from Lempel-Ziv phrases.

A text is parsed as Lempel-Ziv 78 compression does: each phrase is the shortest string from the
current position that is not yet in the text's dictionary. Texts that would compress well together
share many phrases. The phrase set is hashed and summed up by its smallest values under many hash
functions; the share of equal minima estimates the overlap of two phrase sets.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phenoscope.llm.text_columns import with_text_columns

MINIMA = 64
DIGITS = 4  # hex digits kept of each minimum
_random = np.random.default_rng(78)
FACTORS = _random.integers(0, 2**32, (MINIMA, 1), dtype=np.uint32) | np.uint32(1)
OFFSETS = _random.integers(0, 2**32, (MINIMA, 1), dtype=np.uint32)
PHRASES_AT_ONCE = 1 << 12


def phrases(text: str) -> set[str]:
    """The dictionary that parsing the text builds."""
    known: set[str] = set()
    phrase = ""
    for char in text:
        phrase += char
        if phrase not in known:
            known.add(phrase)
            phrase = ""
    return known


def fingerprint(text: str) -> str:
    """MINIMA values of DIGITS hex digits each; the empty text has zeros only."""
    known = phrases(text)
    if not known:
        return "0" * (MINIMA * DIGITS)
    hashes = np.fromiter(map(xxhash.xxh32_intdigest, known), np.uint32, len(known))
    low = np.full(MINIMA, 2**32 - 1, np.uint32)
    for start in range(0, len(hashes), PHRASES_AT_ONCE):
        np.minimum(low, (FACTORS * hashes[start : start + PHRASES_AT_ONCE] + OFFSETS).min(axis=1), out=low)
    return ((low ^ (low >> np.uint32(15))) & np.uint32(0xFFFF)).astype(">u2").tobytes().hex()


def with_fingerprints(df: DataFrame, names: dict[str, str]) -> DataFrame:
    """``df`` with the fingerprints of text columns; ``names`` has the new column for each text column.

    A null text counts as empty. Equal texts have equal fingerprints. Columns of ``df`` with the new
    names are replaced; every row stays.
    """
    made = list(names.values())
    compute = lambda *texts: {n: list(map(fingerprint, t)) for n, t in zip(made, texts)}
    return with_text_columns(df, list(names), ", ".join(f"`{n}` string" for n in made), compute)


def likeness(a: Column, b: Column) -> Column:
    """Share of equal minima of two fingerprints, 0 to 1; null if either is null."""
    at = F.sequence(F.lit(1), F.lit(MINIMA * DIGITS), F.lit(DIGITS))
    same = F.filter(at, lambda i: a.substr(i, F.lit(DIGITS)) == b.substr(i, F.lit(DIGITS)))
    return F.when(a.isNotNull() & b.isNotNull(), F.size(same) / F.lit(float(MINIMA)))
