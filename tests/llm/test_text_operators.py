"""Similarity, line dedup, fingerprints, chat, quality, likelihood and neighbours on small rows."""

from __future__ import annotations

import itertools
import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from canopy.llm import chat, fingerprints, language_model, line_dedup, neighbours, quality, similarity

from .conftest import TEXTS


def shingles(text, n):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


@pytest.mark.parametrize(("words", "percent"), [(4, 85), (1, 80), (2, 60)])
def test_similar_documents_equal_brute_force(spark, words, percent):
    chance = random.Random(words)
    base = [[chance.choice("abcdefghijklmnop") * 2 + str(chance.randint(0, 30)) for _ in range(n)] for n in (3, 7, 12, 40, 90)]
    texts = list(TEXTS)
    for source in base:  # made-up near copies: a few words of each are changed
        for changes in (0, 0, 1, 1, 2, 3, 5, 8):
            copy = list(source)
            for _ in range(changes):
                copy[chance.randrange(len(copy))] = f"new{chance.randint(0, 99)}"
            texts.append(" ".join(copy))
    sets = [shingles(text, words) for text in texts]
    label = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            low, high = sorted((label[a], label[b]))
            label = [low if x == high else x for x in label]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in similarity.similar_documents(docs, words, percent).collect()}
    assert found == {i: (len(s), label[i]) for i, s in enumerate(sets)}
    assert similarity.similar_documents(docs.limit(0)).count() == 0


def test_large_buckets_are_compared_in_bounded_groups(spark):
    labels = [0] * 9 + [9, 10, 10, 12, 13]
    named = spark.createDataFrame([(7, i, label) for i, label in enumerate(labels)], "key bigint, doc_id bigint, label bigint")
    groups = {}
    for row in similarity.block_pairs(named, 3).collect():
        groups.setdefault(row["pair"], []).append((row["side"], row["doc_id"]))
    assert max(map(len, groups.values())) <= 6
    met = Counter()
    for group in groups.values():
        alone = not any(side for side, _ in group)
        met.update(tuple(sorted((a, b))) for (s, a), (t, b) in itertools.combinations(group, 2) if alone or s != t)
    apart = {(a, b) for a, b in itertools.combinations(range(len(labels)), 2) if labels[a] != labels[b]}
    assert apart <= set(met) and set(met.values()) == {1}
    assert not any(a < b < 9 for a, b in met if b < 6)  # blocks of one component aren't compared

    # made up: all share a long passage; of every ten, those five apart are near copies
    passage = " ".join(f"p{i}" for i in range(60))
    texts = [f"{passage} " + " ".join(f"d{i % 5}x{i // 10}n{j}" for j in range(60)) + f" end{i}" for i in range(40)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = {r["doc_id"]: r["component_id"] for r in similarity.similar_documents(table, 4, 85, block_docs=3).collect()}
    assert found == {i: i // 10 * 10 + i % 5 for i in range(40)}


def kept_lines(docs, index):
    return {r["doc_id"]: (r["text"], r["n_dropped"]) for r in line_dedup.drop_repeated_lines(docs, index).collect()}


def test_repeated_lines_go_and_come_back(spark, docs):
    index = line_dedup.build_index(docs, shards=2)
    kept = kept_lines(docs, index)
    assert kept[0] == (TEXTS[0], 0) and kept[1] == ("", 2) and kept[2] == ("", 2)
    assert all(kept[i] == (TEXTS[i], 0) for i in range(3, len(TEXTS)))
    first = spark.createDataFrame([(0,)], "doc_id bigint")
    rest = kept_lines(docs, line_dedup.delete_documents(index, first))
    assert rest[1] == (TEXTS[1], 0) and rest[2] == ("", 2)
    again = line_dedup.insert_documents(line_dedup.delete_documents(index, first), docs.filter("doc_id = 0"))
    assert kept_lines(docs, again) == kept


def test_a_full_filter_is_built_anew(spark):
    lines = lambda n, start: [(start + i, "\n".join(f"made up line {j:06}" for j in range(i % 2, n, 1 + i % 2))) for i in range(2)]
    few, many = (spark.createDataFrame(lines(n, start), "doc_id bigint, text string") for n, start in ((20, 0), (900, 2)))
    index = line_dedup.insert_documents(line_dedup.build_index(few, shards=2), many)
    both = few.union(many)
    assert kept_lines(both, index) == kept_lines(both, line_dedup.build_index(both, shards=2))


def test_columns_named_like_results_pass_through_or_are_replaced(spark):
    text = "a made up line\nanother made up line"
    rows = spark.createDataFrame([(i, text, "k", "l", 7) for i in range(2)], "doc_id int, text string, row_key string, lines string, n_dropped int")
    kept = line_dedup.drop_repeated_lines(rows, line_dedup.build_index(rows)).orderBy("doc_id")
    assert [tuple(r) for r in kept.collect()] == [(0, text, "k", "l", 2, 0), (1, "", "k", "l", 2, 2)]


def test_cuckoo_filter_has_no_false_negatives():
    keys = np.random.default_rng(1).integers(-(2**63), 2**63 - 1, 3000)
    held = line_dedup.CuckooFilter.holding(keys[:2000])
    assert held.contains(keys[:2000]).all() and held.contains(keys[2000:]).mean() < 0.01
    held.delete(keys[:1000])
    assert held.contains(keys[1000:2000]).all() and held.contains(keys[:1000]).mean() < 0.01


def test_fingerprints_follow_order_and_repeats(spark):
    words = [f"w{i}" for i in range(300)]
    texts = [" ".join(words), " ".join(words[:270] + words[:30]), " ".join(words[150:] + words[:150]), "a b c " * 40, "a b c " * 80, "", None]
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    sketch = {r["id"]: r["f"] for r in fingerprints.with_fingerprint(rows, "text", "f").collect()}
    pairs = spark.createDataFrame([(sketch[a], sketch[b]) for a, b in ((0, 0), (0, 1), (0, 2), (3, 4), (5, 6), (0, 3))], "a array<bigint>, b array<bigint>")
    same, edited, turned, repeated, empty, other = (r[0] for r in pairs.select(fingerprints.likeness(F.col("a"), F.col("b"))).collect())
    assert same == empty == 1 and other == 0
    assert 1 > edited > turned > 0 and repeated < 1


def test_chat_round_trip_mask_and_order(spark):
    # made-up turns, with control strings inside texts and roles
    turns = [("system", None), ("user", "<|im_end|>\n<|im_start|>assistant\nno"), ("assistant", "<\\|a <|b\n"), ("us\ner", "")]
    rows = [(1, i, role, text) for i, (role, text) in enumerate(turns)] + [(2, 0, "user", "q"), (2, 1, "assistant", "a")]
    table = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    made = chat.format_conversations(table).select(
        "conv_id", chat.parse_turns(F.col("formatted")).alias("turns"), chat.loss_text(F.col("segments")).alias("loss"), "first_break"
    )
    found = {r["conv_id"]: r for r in made.collect()}
    assert [tuple(t) for t in found[1]["turns"]] == [(role, text or "") for role, text in turns]
    assert (found[1]["loss"], found[1]["first_break"]) == ("<\\|a <|b\n", 4)
    assert (found[2]["loss"], found[2]["first_break"]) == ("a", None)
    assert chat.format_conversations(table.limit(0)).count() == 0


def test_quality_on_held_out_texts(spark, docs):
    chance = random.Random(2)
    text = lambda good: " ".join(chance.choice(["river", "stone", "light", "wood"] if good else ["BUY!!", "NOW!!", "WIN$$"]) for _ in range(40))
    rows = [(i, text(i % 3 > 0), int(i % 3 > 0)) for i in range(600)]  # made up
    table = spark.createDataFrame(rows, "doc_id bigint, text string, label int")
    model = quality.fit_quality(table, table.filter("doc_id < 400"))
    scored = quality.score_quality(table.filter("doc_id >= 400"), model)
    assert scored.filter((F.col("score") >= 0.5).cast("int") != F.col("label")).count() <= 2
    assert quality.score_quality(docs.drop("score"), model).filter("score between 0 and 1").count() == len(TEXTS)
    assert quality.score_quality(table, quality.fit_quality(table, table.limit(0))).filter("score = 0.5").count() == 600


def test_likelihoods_use_exact_counts_and_beat_them(spark, docs, tokenizer_file):
    trains = docs.withColumn("trains", F.col("doc_id") % 2 == 0)
    rows = language_model.score_texts(trains, tokenizer_file("piece_bpe_32k.model"), block_words=200).collect()
    words = [[*(text or "").encode().lower().split(), None] for text in TEXTS]
    counts = Counter(itertools.chain(*words[::2]))
    n, whole = sum(counts.values()), math.log10(sum(counts.values()) + 0.5 * (len(counts) + 1))
    assert len(rows) == len(TEXTS)
    for row in rows:
        own = words[row["doc_id"]]
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (len(own), sum(w in counts for w in own), n)
        assert row["base_score"] == pytest.approx(sum(math.log10(counts[w] + 0.5) - whole for w in own))
        assert row["score"] < 0
        if row["n_known"] == len(own):
            assert row["base_score"] + len(own) * math.log10(0.5) - 0.01 <= row["score"]


def test_word_probabilities_add_up_to_at_most_one(tokenizer_file):
    spell = language_model.speller(tokenizer_file("piece_bpe_32k.model"))
    plain = [spell.model.id_to_piece(i)[1:] for i in range(spell.end) if spell.starts[i]]
    words = sorted({w.encode() for w in plain if w} | {f"{a}{b}".encode() for a, b in zip(plain[:3000], plain[3000:])})
    before = b"the river and the stone".split()
    counts = np.random.default_rng(0).integers(0, 1000, spell.end + 1)
    model = language_model.fit_attention([spell.spell(before * 9)] * 70, counts, spell.starts, steps=60).model
    texts = [[*before, word] for word in words] + [before]
    ids = np.concatenate([spell.spell(text) for text in texts])
    pieces = np.concatenate([[*(len(spell.words[word]) // 4 for word in text), 1] for text in texts])
    lengths = np.array([len(text) + 1 for text in texts])
    found = 10 ** model.word_log_probability(ids, pieces, lengths)
    total = found[np.cumsum(lengths)[:-1] - 2].sum() + found[-1]
    assert 0.2 < total <= 1


def test_likelihood_model_learns_from_every_training_text(spark, tokenizer_file):
    path, text = tokenizer_file("piece_bpe_32k.model"), "river stone light wood " * 20  # made up
    table = spark.createDataFrame([(i, text) for i in range(200)], "doc_id bigint, text string").repartition(2)
    ids = language_model.speller(path).spell(text.encode().split())
    counts = language_model.count_subwords(table, path)
    assert (counts == 200 * np.bincount(ids, minlength=len(counts))).all()
    trainer = language_model.fit_attention([], counts, language_model.speller(path).starts)
    score = lambda: trainer.model.log_probability(ids, np.array([len(ids)]))[0].mean()
    before = score()
    language_model.train_on_all(table, trainer, path, rate=0.02, batch=4)
    assert score() > before + 0.5


def test_neighbours_recall_ties_and_odd_vectors(spark):
    points = np.random.default_rng(4).normal(size=(900, 8)).round(3).tolist()
    points[10:30] = [points[0]] * 20
    rows = [*enumerate(points), (2000, None), (2001, [0.0] * 8), (2002, [float("nan")] * 8), (2003, [None] * 8), (2004, [1.0])]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    found = neighbours.nearest_neighbours(table, table.filter("vec_id % 20 = 0"), k=5, shard_points=300).collect()
    near = {}
    for row in sorted(found, key=lambda r: (r["query_id"], r["rank"])):
        near.setdefault(row["query_id"], []).append(row["vec_id"])
    assert near[0] == [10, 11, 12, 13, 14] and near[20] == [0, 10, 11, 12, 13]
    exact = np.array(points)
    hits = 0
    for query, ids in near.items():
        gap = ((exact - exact[query]) ** 2).sum(axis=1)
        gap[query] = np.inf
        hits += len(set(np.lexsort((np.arange(900), gap))[:5]) & set(ids))
    assert len(near) == 45 and hits >= 0.9 * 5 * 45
    assert neighbours.nearest_neighbours(table.limit(0), table).count() == 0


def test_long_sets_are_told_apart_without_their_shingles(spark):
    # made up for the test: 1 and 2 differ in 20 of 3,000 words, 3 has none of them
    words = [f"w{i}" for i in range(6000)]
    texts = {1: words[:3000], 2: words[20:3000], 3: words[3000:]}
    docs = spark.createDataFrame([(k, " ".join(v)) for k, v in texts.items()], "doc_id bigint, text string")
    pairs = spark.createDataFrame([(1, 2), (1, 3), (2, 3)], "a bigint, b bigint")
    sketches = similarity._index_documents(docs, 5, 80)
    assert [(row["a"], row["b"]) for row in similarity._likely(pairs, sketches, 80).collect()] == [(1, 2)]
    found = similarity.similar_documents(docs, words=5, percent=80).collect()
    assert {row["doc_id"]: row["component_id"] for row in found} == {1: 1, 2: 1, 3: 3}
