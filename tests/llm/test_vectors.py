"""Exact search, clustering and compression of vectors against plain Python."""

from __future__ import annotations

import hashlib
import math
import random
from collections import defaultdict

import numpy as np
import pytest

from canopy.llm import clustering, exact_search, queries, vector_codes

SCHEMA = "vec_id bigint, embedding array<float>, label int, values string"


def made_up_vectors(spark, width, count=260):
    """Random vectors with repeats, ties and rows that can't take part."""
    chance = random.Random(width)
    base = [[chance.gauss(0, 0.4) for _ in range(width)] for _ in range(count)]
    for i in range(0, count, 7):
        base[i] = base[0]
    base[5] = [0.0] * width
    rows = [(i * 5 - 50, [float(np.float32(x)) for x in v], i % 4 or None, "x") for i, v in enumerate(base)]
    odd = [None, [None] * width, [math.nan] * width, [math.inf] + [0.0] * (width - 1)]
    table = spark.createDataFrame(rows + [(2000 + i, v, 1, None) for i, v in enumerate(odd)], SCHEMA).repartition(5)
    return rows, table


def scaled(vector, scale):
    return [math.floor(scale * x) for x in vector]


@pytest.mark.parametrize("width", [3, 64])
def test_highest_products_equal_brute_force(spark, width):
    rows, table = made_up_vectors(spark, width)
    table = table.union(table.limit(40)).union(spark.createDataFrame([(7000, [1.0] * (width + 1), 1, "x")], SCHEMA))
    found = defaultdict(list)
    asked = table.filter("vec_id % 50 = 0")
    for r in exact_search.highest_products(table, asked, k=5, shard_points=90).orderBy("query_id", "rank").collect():
        found[r["query_id"]].append((-r["score"], r["vec_id"]))
    ints = {i: scaled(v, 256) for i, v, _, _ in rows}
    products = lambda a: sorted((-sum(x * y for x, y in zip(ints[a], v)), b) for b, v in ints.items() if b != a)
    assert found == {a: products(a)[:5] for a in ints if a % 50 == 0}
    few = table.filter("vec_id in (0, 5, 10)")
    assert exact_search.highest_products(few, few).count() == 6
    assert exact_search.highest_products(table.limit(0), table).count() == 0


def test_a_proof_ends_the_search_early():
    vectors = np.random.default_rng(1).integers(-40, 40, (4000, 16))
    vectors[17] = 3 * vectors[3]
    index = exact_search.ImpactIndex(np.arange(4000), vectors)
    ids, scores = index.highest(3, vectors[3], 5)
    products = vectors @ vectors[3]
    products[3] = products.min()
    assert scores.tolist() == sorted(products.tolist(), reverse=True)[:5] and ids[0] == 17


def moved(centroids, members):
    """Componentwise floor of the mean of each centroid's members; centroids without members stay."""
    return [[sum(xs) // len(xs) for xs in zip(*members[c])] if members[c] else old for c, old in enumerate(centroids)]


def nearest(vector, centroids):
    return min((sum((x - y) ** 2 for x, y in zip(vector, c)), i) for i, c in enumerate(centroids))


@pytest.mark.parametrize(("width", "k"), [(6, 8), (64, 3)])
def test_clusters_equal_plain_rounds(spark, width, k, monkeypatch):
    monkeypatch.setattr(clustering, "CHUNK", 60)
    rows, table = made_up_vectors(spark, width)
    ints = {i: scaled(v, 1024) for i, v, _, _ in rows}
    first = sorted(ints, key=lambda i: hashlib.sha256(f"3:{i}".encode()).hexdigest())[:k]
    centroids = [ints[i] for i in first]
    for _ in range(10):
        members = defaultdict(list)
        for v in ints.values():
            members[nearest(v, centroids)[1]].append(v)
        centroids = moved(centroids, members)
    assigned, found = clustering.cluster_vectors(table, k=k, dimensions=width)
    assert found.tolist() == centroids
    assert {r["vec_id"]: (r["distance"], r["cluster"]) for r in assigned.collect()} == {i: nearest(v, centroids) for i, v in ints.items()}
    assert clustering.cluster_vectors(table.filter("vec_id in (0, 5)"), dimensions=width)[0].count() == 2
    assert clustering.cluster_vectors(table.limit(0))[0].count() == 0


@pytest.mark.parametrize(("width", "parts"), [(24, 8), (64, 8), (5, 2)])
def test_codes_equal_plain_rounds(spark, width, parts):
    rows, table = made_up_vectors(spark, width)
    size = -(-width // parts)
    ints = {i: scaled(v, 4096) + [0] * (parts * size - width) for i, v, _, _ in rows}
    cut = {i: [v[p * size : (p + 1) * size] for p in range(parts)] for i, v in ints.items()}
    books = [[cut[i][p] for i in sorted(cut)[:16]] for p in range(parts)]
    for _ in range(6):
        for p in range(parts):
            members = defaultdict(list)
            for v in cut.values():
                members[nearest(v[p], books[p])[1]].append(v[p])
            books[p] = moved(books[p], members)
    compressed, found = vector_codes.compress_vectors(table, parts=parts)
    assert found.tolist() == books
    expected = {}
    for i, v in cut.items():
        near = [nearest(v[p], books[p]) for p in range(parts)]
        expected[i] = ([code for _, code in near], sum(gap for gap, _ in near))
    result = compressed.collect()
    assert {r["vec_id"]: (r["codes"], r["error"]) for r in result} == expected
    assert {r["vec_id"]: r["label"] for r in result} == {i: label for i, _, label, _ in rows}
    assert vector_codes.compress_vectors(table.limit(0), "values")[0].count() == 0


def test_walsh_coefficients_keep_distances():
    points = np.random.default_rng(2).integers(-900, 900, (30, 5))
    coded = vector_codes.coefficients(points)
    assert (((coded[0] - coded) ** 2).sum(axis=1) == 8 * ((points[0] - points) ** 2).sum(axis=1)).all()
    assert (np.diff(vector_codes.walsh_matrix(8), axis=1) != 0).sum(axis=1).tolist() == list(range(8))


def test_vector_queries_on_odd_tables(spark, odd_dir):
    clusters = queries.embedding_clusters(spark, odd_dir).toPandas()
    assert clusters.groupby("cluster")["distance"].sum().sum() == clusters["inertia"][0]
    codes = queries.embedding_codes(spark, odd_dir).toPandas()
    assert len(codes) == len(clusters) and codes["code"].str.fullmatch("(0[0-9a-f]){8}").all()
    assert queries.highest_inner_products(spark, odd_dir).groupBy("query_id").count().filter("count <> 5").count() == 0
