"""From documents to packed sequences: columns survive every stage and the sequences hold the documents' tokens."""

from __future__ import annotations

import os
import tempfile
from collections import defaultdict

from pyspark.sql import functions as F

import corpus_pipeline
from phenoscope.llm.library_tokens import load, tokenizer_file
from phenoscope.llm.packing import END_ID, WINDOW
from phenoscope.sources.tables import read_table


def test_columns_survive_and_sequences_hold_all_tokens(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    own = {"score": F.lit(-7.5), "n_words": F.col("doc_id") * 2, "spans": F.lit("mine"), "_lang": F.lit("x"), "_row": F.lit("y"), "kept": F.lit("z")}
    docs = read_table(spark, sf0001, "documents").withColumns(own)
    docs.write.parquet(f"{folder}/documents.parquet")
    read_table(spark, sf0001, "labels").write.parquet(f"{folder}/labels.parquet")
    pieces = corpus_pipeline.run(spark, folder, f"{folder}/out").collect()

    stages = sorted(os.listdir(f"{folder}/out"))
    counts = [docs.count()]
    for stage in stages[:-1]:
        left = spark.read.parquet(f"{folder}/out/{stage}")
        assert left.columns == docs.columns
        assert left.where("score <> -7.5 OR n_words <> doc_id * 2 OR spans <> 'mine' OR _lang <> 'x' OR _row <> 'y' OR kept <> 'z'").count() == 0
        counts.append(left.count())
    assert counts == sorted(counts, reverse=True) and counts[-1] > 0

    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/out/{stages[-2]}").collect()}
    tokenizer = load(tokenizer_file("word_bpe_49k.json"))
    of_document, of_sequence = defaultdict(list), defaultdict(list)
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        assert len(p.ids) == p.length and p.start == len(of_document[p.doc_id])
        of_document[p.doc_id] += p.ids
    assert of_document == {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, END_ID] for i, t in texts.items()}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == len(of_sequence[p.sequence_id])
        of_sequence[p.sequence_id] += p.ids
    assert sum(len(s) != WINDOW for s in of_sequence.values()) <= 1 and max(map(len, of_sequence.values())) <= WINDOW
