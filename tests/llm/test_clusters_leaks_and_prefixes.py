"""Clustering, benchmark leaks and conversation prefixes against plain versions; all inputs are made up for the tests."""

import collections
import hashlib
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from offer_lake.llm.centroid_clusters import SimplexProjection, cluster_vectors, nearest
from offer_lake.llm.count_min import count_hashes
from offer_lake.llm.decontamination import find_benchmark_text, join_items
from offer_lake.llm.prefix_trie import gather_turns, prefix_trie

WORD = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def digest(values):
    return hashlib.sha256(",".join(map(str, values)).encode()).hexdigest()


def sorted_rows(rows):
    return sorted(repr(tuple(row)) for row in rows)


# --- clusters ---------------------------------------------------------------


def plain_clusters(vectors, first, clusters, rounds):
    centroids = vectors[first[:clusters]]

    def assign():
        distances = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
        return distances.argmin(axis=1), distances.min(axis=1)

    for _ in range(rounds):
        found, _ = assign()
        centroids = np.array([vectors[found == c].sum(axis=0) // max(1, (found == c).sum()) if (found == c).any() else centroids[c] for c in range(len(centroids))])
    return *assign(), centroids


@pytest.mark.parametrize("spread", [0.0, 0.3, 5.0])
def test_clusters_equal_a_plain_version(spark, spread):
    draw = np.random.default_rng(4)
    values = draw.normal(size=(12, 8))[draw.integers(0, 12, 600)] + spread * draw.normal(size=(600, 8))
    values[100:250] = values[0]  # many equal vectors
    odd = [(900, None), (901, [1.0] * 7), (902, [float("nan")] * 8), (903, [None] * 8), (904, [float("inf")] * 8), (905, [])]
    frame = spark.createDataFrame([*((i, v.tolist()) for i, v in enumerate(values)), *odd], "vec_id long, embedding array<double>")
    found, centroids = cluster_vectors(frame.withColumn("cluster", F.lit("x")), -F.col("vec_id"), clusters=9, rounds=3, dimensions=8)
    clusters, distances, moved = plain_clusters(np.floor(values * 256).astype(np.int64), np.arange(600)[::-1], 9, 3)
    assert (centroids == moved).all()
    assert sorted(map(tuple, found.collect())) == list(zip(range(600), clusters.tolist(), distances.tolist()))


def test_projection_never_rules_out_the_nearest_centroid():
    draw = np.random.default_rng(7)
    for flat in (64, 5, 1, 0):  # vectors that fill the space, a part of it, a line, a point
        vectors = draw.integers(-900, 900, (400, flat)) @ draw.integers(-3, 4, (flat, 64))
        projection = SimplexProjection(vectors[:40])
        found, distances = nearest(vectors, projection.apexes(vectors), vectors[:40], projection.apexes(vectors[:40]))
        exact = ((vectors[:, None] - vectors[:40]) ** 2).sum(axis=2)
        assert (found == exact.argmin(axis=1)).all() and (distances == exact.min(axis=1)).all()


def test_clusters_of_huge_few_and_no_vectors(spark):
    frame = spark.createDataFrame([(1, [1e30, 0.0]), (1, [1e30, 0.0]), (None, [-1e30, 0.5])], "vec_id long, embedding array<double>")
    found, centroids = cluster_vectors(frame, F.col("vec_id"), dimensions=2)
    assert len(centroids) == 3 and sorted(r.distance for r in found.collect()) == [0, 0, 0]
    none, centroids = cluster_vectors(frame.where("vec_id = 7"), F.col("vec_id"), dimensions=2)
    assert none.count() == len(centroids) == 0


# --- benchmark leaks --------------------------------------------------------


def plain_leaks(documents, items):
    spans = collections.defaultdict(set)
    for item, text in items:
        words = WORD.findall(text.lower() if text else "")
        length = min(10, len(words))
        for i in range(len(words) - length + 1 if words else 0):
            spans[tuple(words[i:i + length])].add(item)
    for doc, text in documents:
        words = WORD.findall(text.lower() if text else "")
        hit, found = set(), set()
        for length in {len(span) for span in spans}:
            for i in range(len(words) - length + 1):
                if tuple(words[i:i + length]) in spans:
                    hit |= set(range(i, i + length))
                    found |= spans[tuple(words[i:i + length])]
        ids = sorted(str(i) for i in found if i is not None)
        yield doc, len(words), len(hit), len(ids) or None, digest(ids) if ids else None


def test_leaks_equal_a_plain_version(spark):
    # Few different words, so that spans begin and end everywhere and often match in part.
    draw = np.random.default_rng(2)
    text = lambda size, words: ", ".join(f"W{w}é" for w in draw.integers(0, words, size))
    items = [(i, text(int(draw.integers(10, 40)), 3)) for i in range(30)]
    items += [(30, "Zebra"), (31, "two  zebras"), (32, None), (33, "?!"), (None, "nameless item here"), (5, items[5][1]), (35, items[5][1])]
    documents = [(i, text(int(draw.integers(0, 120)), 3)) for i in range(80)]
    documents += [(80, "a zebra; TWO zebras"), (81, None), (82, " "), (83, items[7][1] * 50), (83, "the nameless item here"), (None, items[5][1])]
    frame = spark.createDataFrame(documents, "doc_id long, text string").withColumn("n_words", F.lit("x")).withColumn("item_set", F.lit("x"))
    marked, sets = find_benchmark_text(frame, spark.createDataFrame(items, "item_id long, text string"))
    found = marked.join(join_items(sets), "item_set", "left").collect()
    got = sorted_rows((r.doc_id, r.n_words, r.n_hit, r.n_items, r.items_sha256) for r in found)
    assert got == sorted_rows(plain_leaks(documents, items))
    assert all(r.n_hit == sum(s.end - s.start for s in r.spans) for r in found)


def test_without_items_or_documents_nothing_leaks(spark):
    some, none = (spark.createDataFrame(rows, "doc_id long, text string") for rows in ([(1, "a few words")], []))
    items = lambda frame: frame.withColumnRenamed("doc_id", "item_id")
    marked, sets = find_benchmark_text(some, items(none))
    assert [(r.n_words, r.n_hit, r.item_set) for r in marked.collect()] == [(3, 0, None)] and sets.count() == 0
    assert find_benchmark_text(none, items(some))[0].count() == 0


# --- conversation prefixes --------------------------------------------------


def plain_trie(conversations):
    members = collections.defaultdict(list)
    for conv, turns in conversations:
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append((conv is None, conv or 0, conv, len(turns)))
    below = collections.defaultdict(list)
    rows = {}
    for prefix in sorted(members, key=len, reverse=True):
        convs = sorted(members[prefix])
        saved = (len(convs) - 1) * len(prefix[-1][1].split()) if prefix else 0
        children = below[prefix]
        row = (
            convs[0][2], len(prefix), min(members[prefix[:-1]])[2] if prefix else None, len(convs), len(children),
            sum(c[5] for c in children) or 1, saved + sum(c[6] for c in children),
            digest(c[2] for c in convs if c[3] == len(prefix) and c[2] is not None),
        )
        rows[prefix] = row
        if prefix:
            below[prefix[:-1]].append(row)
    return rows.values()


def test_trie_equals_a_plain_version(spark):
    draw = np.random.default_rng(1)
    said = [("user", "hello there you"), ("assistant", "hello there you"), ("user", ""), ("", "a b"), ("usera", "b")]
    talks = [(i, [said[t] for t in draw.integers(0, 5, draw.integers(0, 7))]) for i in range(300)]
    talks += [(5000 * i, talks[3][1] + [("user", "again")]) for i in range(1, 60)]  # many copies with ids far apart
    talks += [(400, [("user", f"turn {i}") for i in range(900)]), (3, talks[8][1]), (None, talks[9][1]), (None, [("user", "no id")])]
    frame = spark.createDataFrame(talks, "conv_id long, turns array<struct<role:string,text:string>>").withColumn("depth", F.lit("x"))
    assert sorted_rows(prefix_trie(frame).collect()) == sorted_rows(plain_trie(talks))
    assert prefix_trie(frame.limit(0)).count() == 0


def test_turns_are_gathered_in_order(spark):
    rows = [(1, 2, "user", "c"), (1, None, "user", "a"), (1, 1, None, None), (1, 2, "user", "b"), (1, 2, "user", "b"), (None, 1, "user", "lost"), (2, 1, "x", "y")]
    found = gather_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert {r.conv_id: [tuple(t) for t in r.turns] for r in found} == {
        1: [("user", "a"), ("", ""), ("user", "b"), ("user", "b"), ("user", "c")], 2: [("x", "y")],
    }


def test_sketch_never_counts_too_low(spark):
    hashes = np.random.default_rng(9).integers(0, 1 << 63, 5000).astype(np.uint64)
    rows = [(bytearray(hashes[i::7].tobytes()),) for i in range(7)] + [(bytearray(hashes[:100].tobytes()),), (bytearray(),)]
    sketch = count_hashes(spark.createDataFrame(rows, "hashes binary").repartition(4), 5100)
    assert (sketch.estimate(hashes[:100]) == 2).all() and (sketch.estimate(hashes) >= 1).all()
    assert (sketch.estimate(hashes[100:]) == 1).mean() > 0.9
    assert (sketch.estimate(hashes + np.uint64(1)) == 0).mean() > 0.9
