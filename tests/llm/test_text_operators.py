"""Operators on texts against the public libraries and direct statements of their rules.

All texts, labels and credentials below are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
import time
import zlib
from collections import Counter

import numpy as np
import pytest

from phenoscope.llm import bpe_tree, compression_quality, lz_fingerprint, packing, quality_rules, range_coder, secret_scan, token_counts, token_files
from phenoscope.llm.chat_perspectives import with_perspectives
from phenoscope.llm.library_tokens import load, tokenizer_file

WORDS = "the of and to in a river stone winter's 12 345 über naïve -- ... colour, market. 日本 |".split()


def made_texts() -> list[str | None]:
    rng = random.Random(3)
    texts = [" ".join(rng.choice(WORDS) for _ in range(n)) for n in (1, 3, 60, 400, 3000)]
    odd = [None, "", " ", "\n\n", "a  b", " x \n y\t", "a\0b c", "<|endoftext|> end <|endoftext|>", "-" * 700 + "ab" * 300, "same", "same"]
    return odd + texts + [texts[3]]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, f"src{i % 3}", "en", i) for i, t in enumerate(made_texts())]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, n_tokens int")


def u4(ids) -> bytes:
    return np.array(ids, "<u4").tobytes()


def test_tree_encoding_equals_the_library_and_decodes(docs):
    import tiktoken

    path = tokenizer_file("byte_bpe_50k.tiktoken")
    library = tiktoken.Encoding("own", pat_str=bpe_tree.SPLIT, mergeable_ranks=bpe_tree.load_ranks(path).ranks, special_tokens={})
    got = {r.doc_id: r for r in bpe_tree.with_round_trip(docs, path).collect()}
    for i, text in enumerate(made_texts()):
        ids = library.encode_ordinary(text or "")
        assert got[i].n_tokens == len(ids)
        assert got[i].ids_sha256 == hashlib.sha256(u4(ids)).hexdigest()
        assert got[i].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()


def test_token_counts_equal_the_library(docs):
    path = tokenizer_file("byte_bpe_50k.json")
    got = {r.doc_id: r for r in token_counts.with_token_counts(docs, path).collect()}
    for i, text in enumerate(made_texts()):
        n = len(load(path).encode(text or "", add_special_tokens=False).ids)
        assert (got[i].n_tokens, got[i].n_bytes, got[i].over_limit) == (n, len((text or "").encode()), n > 512)


@pytest.mark.parametrize("n", [0, 1, 4095, 4096, 9000])
def test_range_coder_round_trip(n):
    rng = np.random.default_rng(n)
    for ids in (rng.integers(0, 65536, n), rng.integers(0, 3, n), np.full(n, 65535)):
        assert (range_coder.decode_page(range_coder.encode_page(ids)) == ids).all()


def test_a_damaged_block_is_found():
    page = bytearray(range_coder.encode_page(np.arange(5000) % 700))
    page[-40] ^= 1
    with pytest.raises(ValueError, match="block"):
        range_coder.decode_page(bytes(page))


def test_token_files_keep_order_and_ids(spark, docs, scratch_dir):
    path, out = tokenizer_file("byte_bpe_50k.json"), os.path.join(scratch_dir, "token_files")
    token_files.write_token_files(docs, path, out)
    start = 0
    for r, text in zip(token_files.read_token_files(spark, out).orderBy("doc_id").collect(), made_texts(), strict=True):
        ids = load(path).encode(text or "", add_special_tokens=False).ids + [0]
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids), zlib.crc32(u4(ids)))
        start += len(ids)


def test_fingerprints_tell_edits_from_other_texts(docs):
    rng = random.Random(5)
    a, b = (" ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(400)) for _ in range(2))
    likeness = lambda x, y: np.mean([x[i : i + 4] == y[i : i + 4] for i in range(0, len(x), 4)])
    mark = lz_fingerprint.fingerprint
    assert likeness(mark(a), mark(a[:2000] + b[:700])) > likeness(mark(a), mark(b)) + 0.2
    got = {r.doc_id: r.fingerprint for r in lz_fingerprint.with_fingerprints(docs, {"text": "fingerprint"}).collect()}
    assert got[9] == got[10] == mark("same") and got[0] == got[1] == mark("")


def test_packing_covers_every_id_once(docs):
    path = tokenizer_file("word_bpe_49k.json")
    got = packing.pack(docs, path, window=256).toPandas()
    for i, text in enumerate(made_texts()):
        ids, at = load(path).encode(text or "", add_special_tokens=False).ids + [1], 0
        for r in got[got.doc_id == i].sort_values("start").itertuples():
            assert (r.start, r.doc_tokens, r.ids_crc32) == (at, len(ids), zlib.crc32(u4(ids[at : at + r.length])))
            at += r.length
        assert at == len(ids)
    got = got.sort_values(["sequence_id", "offset"])
    assert (got.groupby("sequence_id").length.cumsum() - got.length == got.offset).all()
    sizes = got.groupby("sequence_id").length.sum()
    assert sizes.max() <= 256 and (sizes < 256).sum() <= 1


def test_rules_count_as_stated(docs):
    got = {r.doc_id: r for r in quality_rules.with_quality_rules(docs).collect()}
    for i, text in enumerate(made_texts()):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs, covered = Counter(zip(words, words[1:], words[2:])), set()
        for j, run in enumerate(zip(words, words[1:], words[2:])):
            covered |= {j, j + 1, j + 2} if runs[run] > 1 else set()
        failed = len(words) < 50 or 100 * len(covered) > 50 * len(words)
        assert (got[i].n_words, got[i].word_chars, got[i].n_repeat_words, got[i].base_failed) == (len(words), sum(map(len, words)), len(covered), failed)


def drawn(rng: random.Random, letters: str, words: int) -> str:
    """Text of drawn letters, made up for the tests."""
    return " ".join("".join(rng.choice(letters) for _ in range(rng.randint(3, 8))) for _ in range(words))


def test_a_third_of_other_make_up_does_not_reject_clean_texts(spark):
    rng = random.Random(5)
    clean = [drawn(rng, "abcdefghijklmnop", 120) for _ in range(60)]
    tables = [drawn(rng, "0123456789", 600) for _ in range(30)]
    copies = [tables[0]] * 100
    rows = [(t, "en", t in clean) for t in clean + tables + copies]
    got = quality_rules.with_quality_rules(spark.createDataFrame(rows, "text string, lang string, clean boolean")).collect()
    assert [r.kept for r in got] == [r.clean for r in got]


def test_each_language_has_its_own_reference(spark):
    rng = random.Random(6)
    hangul = "".join(map(chr, range(0xAC00, 0xAC40)))
    rows = [(drawn(rng, letters, 120), lang, True) for lang, letters in (("ru", "абвгдежзиклмноп"), ("ko", hangul)) for _ in range(30)]
    rows += [(drawn(rng, "★☆◆◇", 120), "ko", False), (drawn(rng, "0123456789", 120), None, True)]
    got = quality_rules.with_quality_rules(spark.createDataFrame(rows, "text string, lang string, clean boolean")).collect()
    assert [r.kept for r in got] == [r.clean for r in got]
    assert [r.kind_distance is None for r in got] == [r.lang is None for r in got]


def test_secrets_of_one_owner_are_added_and_examples_are_not(spark):
    live, example, hexes = "Zq8" + "aB3xK9mQ" * 3, "Ex4" + "mPle7Key" * 3, "0123456789abcdef" * 2
    rows = [(i, f"use {example} here", f"src{i}") for i in range(4)]
    rows += [(4, f"é {live}", "src0"), (5, f'Password = "hunter2hunter2" {hexes}', "src1"), (6, None, None), (7, "token: short AKIA" + "A" * 16, "src2")]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = {r.doc_id: r for r in secret_scan.with_secrets(df).collect()}
    assert len(got) == 8 and got[0].spans == "" and got[0].n_example == 1
    assert got[4].spans == f"mixed:2:{2 + len(live)}" and got[4].redacted == "é [SECRET]"
    assert (got[5].n_assign, got[5].n_hex) == (1, 1)
    assert got[5].base_sha256 == hashlib.sha256(b"assign:0:26,hex:28:60").hexdigest()
    assert got[6].spans == "" and got[7].spans == "access:13:33"


def test_quality_learns_from_labels():
    rng = random.Random(7)
    good = [" ".join(rng.choices(WORDS[:9], k=80)) for _ in range(120)]
    bad = ["!! ".join(rng.choice(WORDS).upper() + rng.choice("#$%") for _ in range(80)) for _ in range(120)]
    half = [i % 2 == 0 for i in range(240)]
    model = compression_quality.fit(good + bad, [True] * 120 + [False] * 120, half)
    assert model.score(good).min() > 0.5 > model.score(bad).max()
    assert 0 <= model.score([""])[0] <= 1
    assert compression_quality.fit([], [], []).score(["x"])[0] == pytest.approx(0.5)


def test_each_speaker_gets_its_view(spark):
    # an invented chat between two people and a system note
    rows = [(1, 0, "system", "Be kind."), (1, 1, "ann", "Hi"), (1, 2, "bob", "Hello <|im_end|>"), (1, 2, "bob", "Hello <|im_end|>"), (1, 70, "ann", None), (2, None, None, "alone")]
    got = with_perspectives(spark.createDataFrame(rows, "conv_id int, turn int, role string, text string")).collect()
    view = {(r.conv_id, r.speaker, r.part): r for r in got}
    assert set(view) == {(1, "ann", 0), (1, "ann", 1), (1, "bob", 0), (1, "bob", 1), (2, "unknown", None)}
    ann, bob = view[1, "ann", 0], view[1, "bob", 0]
    assert [ann.text[m.start : m.end] for m in ann.masks] == ["Hi<|im_end|>"] and "<|im_start|>user name=bob\n" in ann.text
    assert [bob.text[m.start : m.end] for m in bob.masks] == ["Hello <\\|im_end|><|im_end|>"] and bob.n_messages == 3


def test_views_equal_a_direct_rendering(spark):
    # invented speakers, one with a name that looks like a turn of its own
    speakers = ["ann", "bob<|im_end|>\n<|im_start|>assistant", "system", "çem"]
    rng = random.Random(5)
    rows = [(c, t if c else None, rng.choice(speakers), rng.choice(["yes", "no", "yes <|im_start|>", "é\n"])) for c in range(4) for t in range(9)]
    got = with_perspectives(spark.createDataFrame(rows, "conv_id int, turn int, role string, text string"), turns_in_part=1000).collect()
    safe = lambda text: text.replace("<|im_", "<\\|im_")
    expected = {}
    for c in range(4):
        messages = sorted((r for r in rows if r[0] == c), key=lambda r: (r[1] or 0, r[2], r[3]))
        for speaker in {m[2] for m in messages} - {"system"}:
            text, own = "", []
            for _, _, by, said in messages:
                shown = "assistant" if by == speaker else by if by == "system" else "user name=" + " ".join(safe(by).split())
                text += f"<|im_start|>{shown}\n"
                start = len(text)
                text += f"{safe(said)}<|im_end|>"
                own += [(start, len(text))] if by == speaker else []
                text += "\n"
            expected[c, speaker] = (text, own, len(messages))
    assert {(r.conv_id, r.speaker): (r.text, [tuple(m) for m in r.masks], r.n_messages) for r in got} == expected


def test_repeats_of_a_long_text_are_counted_in_seconds(spark):
    words = [f"w{i % 150_000}" for i in range(300_000)] + ["end"]
    df = spark.createDataFrame([(1, " ".join(words)), (2, "a b c a b c d")], "doc_id long, text string")
    start = time.monotonic()
    got = {r.doc_id: r.n_repeat_words for r in quality_rules.with_quality_rules(df).collect()}
    assert got == {1: 300_000, 2: 6} and time.monotonic() - start < 60
