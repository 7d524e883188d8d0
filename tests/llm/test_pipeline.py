"""The corpus pipeline on a few made-up documents with odd rows."""

from __future__ import annotations

import random

import corpus_pipeline


def test_stages_keep_clean_documents(spark, tmp_path):
    chance = random.Random(1)
    clean = [" ".join(chance.choice("abcdefgh") * 3 + str(chance.randint(0, 99)) for _ in range(60)) for _ in range(40)]
    poor = ["WIN!! NOW!! BUY!! " * chance.randint(5, 20) for _ in range(20)]
    near = clean[0] + " more"
    texts = [*clean, near, f"{clean[1]}\nown line here", *poor, None, ""]
    rows = [(i, text, "en", "web", len(text or "")) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, score string, row_key string, n_chars bigint")
    labels = spark.createDataFrame([(i, int(not 42 <= i < 62), 0) for i in range(62)], "doc_id bigint, quality int, toxic int")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    left = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left = corpus_pipeline.materialize(stage(spark, left, str(tmp_path)), "stage")
        assert left.schema.names == docs.schema.names
    kept = {r["doc_id"]: r["text"] for r in left.collect()}
    assert all(kept.get(i) == text for i, text in enumerate(clean))
    assert 40 not in kept and kept[41] == "own line here" and not set(range(42, 62)) & set(kept)
    packed = corpus_pipeline.pack_windows(spark, left, str(tmp_path))
    assert {r["doc_id"] for r in packed.collect()} == set(kept)
    empty = left.limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, str(tmp_path)).count() == 0


def test_copies_of_which_only_blank_lines_are_left_go(spark):
    text = "a first paragraph of some words\n\n \t\r\na second paragraph of some words\n"  # made up
    rows = [(0, text, len(text)), (1, text, len(text)), (2, f"{text}\nown line", len(text) + 9)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, n_chars bigint")
    kept = {r["doc_id"]: r["text"] for r in corpus_pipeline.drop_repeated_lines(spark, docs, "").collect()}
    assert set(kept) == {0, 2} and kept[0] == text and kept[2].strip() == "own line"
