"""Token ids of whole texts by a tokenizers file, with one library call per distinct word.

A text is cut before lone spaces and line ends that stand between two other characters. Byte-level
tokenizers attach such a space to the next word, and tokenizers with word ends drop white space, so
no token spans a cut and the ids of the pieces, joined, are the ids of the text.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache
from itertools import chain

import numpy as np

CUT = re.compile(r"(?<=\S)(?=[ \n]\S)")
PIECES_KEPT = 1_000_000


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def pieces(text: str) -> list[str]:
    """Substrings that joined give ``text``; none shares a token with its neighbours."""
    if "\0" not in text and " ".join(text.split()) == text.replace("\n", " "):
        return text.replace(" ", "\0 ").replace("\n", "\0\n").split("\0")
    return CUT.split(text)


def _ends_in_mark(piece: str) -> bool:
    """A letter, then one full stop or comma: the mark is a token of its own."""
    return piece[-1:] in (".", ",") and piece[-2:-1].isalpha()


class PieceTable:
    """What ``compute`` gives for each distinct piece of the texts seen lately.

    Values of neighbours add up, so a word before a full stop or comma is looked up without it.
    """

    def __init__(self, compute):
        self.compute = compute
        self.known: dict = {}

    def of(self, texts: list[str]) -> list[list]:
        """For each text the values of its pieces, in order."""
        cut = [pieces(t) for t in texts]
        distinct = set(chain.from_iterable(cut))
        known = self.known
        new = {p for p in distinct if p not in known}
        if len(known) + len(new) > PIECES_KEPT:
            known.clear()
            new = distinct
        marked = [p for p in new if _ends_in_mark(p)]
        plain = new.difference(marked).union(p[:-1] for p in marked).union((".", ","))
        plain = [p for p in plain if p not in known]
        known.update(zip(plain, self.compute(plain)))
        known.update([(p, known[p[:-1]] + known[p[-1]]) for p in marked])
        return [list(map(known.__getitem__, c)) for c in cut]


@lru_cache(maxsize=4)
def load(path: str):
    """The tokenizer of a file, kept for the life of a worker process."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


@lru_cache(maxsize=4)
def _table(path: str) -> PieceTable:
    tokenizer = load(path)

    def ids(new: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes() for e in tokenizer.encode_batch_fast(new, add_special_tokens=False)]

    return PieceTable(ids)


def encode(path: str, texts: list[str]) -> list[bytes]:
    """The ids of each text as little-endian unsigned 32-bit integers."""
    return [b"".join(x) for x in _table(path).of(texts)]
