"""The stages from raw documents to tokens, on small rows with odd cases."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from ledgerwatch.llm import bpe
from ledgerwatch.llm.jobs import tokenizer_file

# The last columns have the names of columns that the operators add.
SCHEMA = "doc_id long, text string, lang string, source string, score int, n_words int, copies int, copy int, size int"


@pytest.fixture(scope="module")
def texts():
    # Made-up texts: plain ones, abuse, noise, copies and odd rows.
    rng = random.Random(21)
    vocabulary = ["".join(rng.choices("abcdefghij", k=5)) for _ in range(3000)]
    plain = {i: " ".join(rng.choices(vocabulary, k=40)) for i in range(200)}
    abuse = {i: " ".join([*rng.choices(vocabulary, k=30), "blockhead", *rng.choices(vocabulary, k=9)]) for i in range(200, 280)}
    others = {300: plain[5], 301: plain[6] + " more", 302: "### " * 40, 303: None, 304: ""}
    return {**plain, **abuse, **others}


def test_stages_keep_clean_documents(spark, texts, tmp_path):
    rows = [(i, text, None if i % 7 == 0 else "en", "a" if i % 3 else None, 1, 2, 3, 4, 5) for i, text in texts.items()]
    rows += rows[10:12] + [(12, "another text with the id of a document that is there already and long enough", "en", "a", 1, 2, 3, 4, 5)]
    docs = spark.createDataFrame(rows, SCHEMA)
    folder = str(tmp_path / "tables")
    docs.write.parquet(f"{folder}/documents.parquet")
    labels = [(i, 1, int(200 <= i < 280)) for i in texts if i < 300]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")

    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.materialize(stage(spark, docs, folder), "stage")
        assert docs.columns == [column.split()[0] for column in SCHEMA.split(", ")]
        kept[name] = [r.doc_id for r in docs.select("doc_id").collect()]
    assert {i for i in kept["toxicity"] if i < 300} == set(range(200)) and 303 in kept["toxicity"]
    assert set(kept["quality rules"]) == {*range(200), 300, 301}
    assert sorted(kept["n-gram Jaccard join"]) == list(range(200))
    mixed = kept["source mix"]
    assert max(map(mixed.count, mixed)) == 2 and abs(len(mixed) - 300) <= 4
    chosen = {r.doc_id: r.text for r in docs.collect()}
    last = corpus_pipeline.training_tokens(spark, docs, folder)
    vocabulary = bpe.read_vocabulary(tokenizer_file())
    decoded = {r.doc_id: r.text for r in bpe.decode(last, vocabulary).collect()}
    assert last.count() == len(mixed) and all(decoded[i] == chosen[i] for i in decoded)


def test_stages_take_empty_tables(spark, tmp_path):
    folder = str(tmp_path / "tables")
    spark.createDataFrame([], SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    assert corpus_pipeline.run(spark, folder).count() == 0
