"""Token stores, packing and SentencePiece against the tokenizer libraries on whole texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from canopy.llm import packing, sentence_pieces, token_store
from canopy.llm import vocabulary as vocabularies
from canopy.llm.vocabulary import packed, vocabulary

from .conftest import TEXTS


def whole_ids(path, text):
    tokenizer = Tokenizer.from_file(path)
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@pytest.mark.parametrize("text", [text or "" for text in TEXTS])
def test_chunks_give_the_ids_of_the_whole_text(tokenizer_file, name, text):
    path = tokenizer_file(name)
    assert vocabulary(path).encode(text) == packed(whole_ids(path, text))


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@pytest.mark.parametrize("batch_bytes", [50, 1 << 20])
def test_texts_encoded_together_keep_their_own_ids(tokenizer_file, monkeypatch, name, batch_bytes):
    monkeypatch.setattr(vocabularies, "BATCH_BYTES", batch_bytes)
    path = tokenizer_file(name)
    texts = [*TEXTS, None, "", " a", "a ", "a\n\nb", "Stra\u00dfe, \u0130stanbul! (x) it's 5.", "a <|endoftext|> b", *TEXTS]
    assert [*vocabulary(path).encode_all(pa.array(texts, pa.string()))] == [packed(whole_ids(path, text)) for text in texts]
    assert [*vocabulary(path).encode_all(pa.array([], pa.string()))] == []


def test_a_repeated_word_is_looked_up_once_for_all_texts(tokenizer_file):
    asked = []
    words = vocabularies.Vocabulary(tokenizer_file("byte_bpe_50k.json"))
    words.words = type("Table", (dict,), {"__missing__": lambda _, word: asked.append(word) or b"abcd"})()
    found = [*words.encode_all(pa.array(["so many words many words"] * 9))]
    assert found == [words.starts["so"] + b"abcd" * 4] * 9
    assert asked.count("many") == asked.count("words") == 1


def test_case_lines_and_punctuation_make_no_new_words(tokenizer_file):
    asked = []
    words = vocabularies.Vocabulary(tokenizer_file("word_bpe_49k.json"))
    words.words = type("Table", (dict,), {"__missing__": lambda _, word: asked.append(word) or b"abcd"})()
    assert [*words.encode_all(pa.array(["so many\nmany Many\nMANY"]))] == [words.starts["so"] + b"abcd" * 4]
    assert [*words.encode_all(pa.array(["so many,\nmany."]))] == [
        words.starts["so"] + b"abcd" + words.starts[","] + b"abcd" + words.starts["."]]
    assert sorted(asked) == ["many", "many", "so", "so"]  # once for each call


def test_frequent_chunks_stay_in_a_full_table(monkeypatch):
    monkeypatch.setattr(vocabularies, "TABLE_BYTES", 1 << 20)
    monkeypatch.setattr(vocabularies, "_tables", {})
    asked = []
    table = vocabularies.ChunkTable(lambda chunk: asked.append(chunk) or chunk.encode())
    for i in range(50_000):
        assert table["often"] == b"often" and table[f"once{i}"] == f"once{i}".encode()
        assert len(table) + len(table.aside) < 8000
    assert asked.count("often") == 1 and len(asked) == 50_001


@pytest.mark.parametrize("bits", [False, True])
@given(st.lists(st.integers(0, 2**32 - 1), max_size=70))
def test_planes_round_trip(bits, ids):
    ends, payload = token_store.pack_segment(np.array(ids, "<u4"), 16, bits)
    assert token_store.unpack_segment(ends, payload, len(ids), 16, bits).tolist() == ids


def test_store_gives_back_all_documents_in_order(spark, docs, tokenizer_file, tmp_path):
    path, folder = tokenizer_file("word_bpe_49k.json"), str(tmp_path / "ids")
    token_store.write_tokens(docs, folder, path, end_id=2, block=64, segment=500, bits=True)
    start = 0
    for row in token_store.read_tokens(spark, folder).orderBy("doc_id").collect():
        ids = [*whole_ids(path, TEXTS[row["doc_id"]]), 2]
        assert (row["start"], row["n_tokens"], bytes(row["ids"])) == (start, len(ids), packed(ids))
        start += len(ids)


def test_packing_uses_every_id_once(docs, tokenizer_file):
    path = tokenizer_file("byte_bpe_50k.json")
    rows = packing.pack_documents(docs, path, end_id=1, window=64, shard_tokens=3000).collect()
    for doc_id, text in enumerate(TEXTS):
        pieces = sorted((r for r in rows if r["doc_id"] == doc_id), key=lambda r: r["start"])
        assert b"".join(bytes(r["ids"]) for r in pieces) == packed([*whole_ids(path, text), 1])
    lengths = {}
    for row in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert row["offset"] == lengths.get(row["sequence_id"], 0)
        lengths[row["sequence_id"]] = row["offset"] + row["length"]
    assert max(lengths.values()) <= 64


def test_seed_gets_its_lexical_neighbour():
    documents = [np.array(ids) for ids in ([1, 2, 3], [7, 8, 9], [1, 2, 4], [7, 8, 5])]
    index = packing.ShardIndex(documents, np.ones(10), 3.0, 8)
    assert index.neighbours(0, np.array([0, 1, 1, 1]), 4).tolist() == [2]


def test_search_goes_on_until_it_finds_a_neighbour():
    documents = [np.array(ids) for ids in ([1, 2, 3], [1, 2], [1, 3], [3, 9])]
    index = packing.ShardIndex(documents, np.array([0, 3, 2, 1, 0, 0, 0, 0, 0, 1.0]), 3.0, 1)
    assert index.neighbours(0, np.array([0, 0, 0, 1]), 4).tolist() == [3]


def test_related_documents_meet_from_opposite_ends_of_the_table(spark, tokenizer_file):
    # made up for the test: document n + 40 repeats most words of document n
    rng, n = np.random.default_rng(3), 40
    words = [[f"w{rng.integers(10**6)}" for _ in range(60)] for _ in range(n)]
    texts = [" ".join(w) for w in words] + [" ".join(w[:50] + ["other"] * 10) for w in words]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    # an index holds about six documents
    rows = packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), end_id=1, window=1024, shard_tokens=1500).collect()
    windows = [{r["sequence_id"] for r in rows if r["doc_id"] == doc_id} for doc_id in range(2 * n)]
    together = sum(bool(windows[i] & windows[i + n]) for i in range(n))
    assert together > 0.6 * n


def test_sentence_pieces_equal_the_library(docs, tokenizer_file):
    path = tokenizer_file("piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    rows = sentence_pieces.encode_decode(docs, path).collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        ids = model.encode(TEXTS[row["doc_id"]] or "")
        assert (row["ids"], row["decoded"]) == (ids, model.decode(ids))


def test_empty_tables(spark, docs, tokenizer_file, tmp_path):
    none = docs.limit(0)
    token_store.write_tokens(none, str(tmp_path / "none"), tokenizer_file("word_bpe_49k.json"), end_id=2)
    assert token_store.read_tokens(spark, str(tmp_path / "none")).count() == 0
    assert packing.pack_documents(none, tokenizer_file("byte_bpe_50k.json"), end_id=1).count() == 0
    assert sentence_pieces.encode_decode(none, tokenizer_file("piece_bpe_32k.model")).count() == 0
