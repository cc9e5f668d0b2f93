import random
from collections import Counter
import re

import numpy as np
import pytest

from tidewater.llm import near_duplicates
from tidewater.llm.components import connected_components
from tidewater.llm.near_duplicates import banding, one_of_each, shared_counts, similar_documents
from tidewater.llm.near_vectors import similar_vectors, split_again

WORD = re.compile(r"[0-9a-z\x80-\U0010ffff]+")


def groups_of(links, count):
    """Smallest member that links reach, for each of ``count`` nodes."""
    group = list(range(count))
    for _ in range(count):
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    return group


def expected_classes(texts):
    """(id, smallest id reached, links) by comparing all pairs."""
    sets = []
    for text in texts:
        words = WORD.findall((text or "").lower())
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else {text or ""})
    links = [
        (i, j) for i in range(len(sets)) for j in range(i) if len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])
    ]
    return [(i, group, sum(i in link for link in links)) for i, group in enumerate(groups_of(links, len(sets)))]


def edited_texts(count, seed=5):
    """Texts with groups of near and exact copies."""
    draw = random.Random(seed)
    words = [f"w{i}" for i in range(500)]
    originals = [draw.choices(words, k=draw.randint(3, 120)) for _ in range(count // 4)]
    texts = []
    for _ in range(count):
        text = list(draw.choice(originals))
        for _ in range(draw.randint(0, 2)):
            text[draw.randrange(len(text))] = draw.choice(words)
        texts.append(" ".join(text))
    return texts


@pytest.mark.parametrize("tile", [2048, 5])
def test_equals_all_pairs(documents, odd_texts, monkeypatch, tile):
    monkeypatch.setattr("tidewater.llm.tiles.TILE_ROWS", tile)
    texts = [*odd_texts, *edited_texts(160)]
    rows = similar_documents(documents(texts)).collect()
    assert sorted((row["doc_id"], row["class_id"], row["n_links"]) for row in rows) == expected_classes(texts)


def test_a_shared_footer_makes_no_large_group(spark, documents, monkeypatch):
    """Texts that share a footer of 60 words, at similarity 0.3, are compared with few others."""
    draw = random.Random(8)
    words, footer = [f"w{i}" for i in range(5000)], " ".join(f"f{i}" for i in range(60))
    compared = spark.sparkContext.accumulator(0)
    real = near_duplicates.linked_rows

    def counted(group, n, similarity):
        compared.add(len(group) ** 2)
        return real(group, n, similarity)

    monkeypatch.setattr(near_duplicates, "linked_rows", counted)
    rows = similar_documents(documents([" ".join(draw.choices(words, k=70)) + " " + footer for _ in range(600)]))
    assert rows.where("n_links > 0").count() == 0
    assert compared.value < 600**2 / 20


def test_one_of_each(spark, documents):
    texts = [*edited_texts(80), None, ""]
    docs = documents(texts)
    kept = one_of_each(docs.union(docs.where("doc_id % 3 = 0")))
    assert kept.columns == docs.columns
    assert sorted(row["doc_id"] for row in kept.collect()) == sorted({group for _, group, _ in expected_classes(texts)})
    assert one_of_each(docs.limit(0)).count() == 0


def test_banding_reaches_the_recall():
    for similarity in (0.6, 0.8, 0.95):
        bands, rows = banding(similarity, recall=0.99)
        assert (1 - similarity**rows) ** bands <= 0.01


def test_shared_counts_of_rare_and_frequent_values(monkeypatch):
    monkeypatch.setattr(near_duplicates, "FREQUENT", 3)
    monkeypatch.setattr(near_duplicates, "BLOCK_COLUMNS", 4)
    draw = np.random.default_rng(1)
    sets = [np.unique(draw.integers(0, 60, 25).astype(np.uint64)) for _ in range(30)]
    for begin, shared in shared_counts(sets[:20], sets[10:]):
        for i, row in enumerate(shared):
            assert row.tolist() == [len(np.intersect1d(sets[begin + i], other)) for other in sets[10:]]


def test_components_of_chains_rings_and_stars(spark):
    links = [(i, i + 1) for i in range(20)] + [(30, 31), (31, 32), (32, 30)] + [(50, i) for i in range(40, 60)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    group = groups_of(links, 60)
    assert sorted(map(tuple, found)) == sorted((node, group[node]) for node in {n for link in links for n in link})


@pytest.mark.parametrize("tile,sample", [(2048, 20_000), (40, 20_000), (2048, 40)])
def test_vectors_equal_all_pairs(spark, monkeypatch, tile, sample):
    monkeypatch.setattr("tidewater.llm.near_vectors.SAMPLE_ROWS", sample)
    monkeypatch.setattr("tidewater.llm.near_vectors.LEAF_ROWS", 60)
    monkeypatch.setattr("tidewater.llm.tiles.TILE_ROWS", tile)
    draw = np.random.default_rng(3)
    centres = draw.standard_normal((60, 32))
    vectors = [(centres[i % 60] + 0.2 * draw.standard_normal(32)).tolist() for i in range(900)]
    vectors += [vectors[5]] * 30 + [[2 * x for x in vectors[6]]]
    units = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    links = [(a, b) for a, b in np.argwhere(units @ units.T >= 0.9).tolist() if a < b]
    odd = [None, [], [0.0] * 32, [float("nan")] * 32, [float("inf")] + [1.0] * 31, [None] + [1.0] * 31, [1.0, 2.0]]
    table = spark.createDataFrame(list(enumerate([*vectors, *odd])), "vec_id long, embedding array<double>")
    rows = sorted(similar_vectors(table.selectExpr("*", "1 as label", "2 as hash")).collect())
    assert [row["vec_id"] for row in rows] == list(range(len(vectors) + len(odd)))
    counts = np.bincount(np.array(links).ravel(), minlength=len(rows)).tolist()
    found = sum(row["n_links"] for row in rows)
    assert found >= 0.999 * sum(counts) and all(row["n_links"] <= n for row, n in zip(rows, counts))
    group = groups_of_many(links, len(rows))
    assert [(row["component_id"], row["kept"]) for row in rows] == [(group[i], group[i] == i) for i in range(len(rows))]


def test_large_leaves_are_split_unless_all_is_near(spark, monkeypatch):
    monkeypatch.setattr("tidewater.llm.near_vectors.LEAF_ROWS", 100)
    draw = np.random.default_rng(7)
    spread, near = draw.standard_normal((2000, 32)), 10 + 0.01 * draw.standard_normal((500, 32))
    leaf_of = [1] * 2000 + [2] * 500 + [3] * 50
    vectors = np.vstack([spread, near, draw.standard_normal((50, 32))]).tolist()
    rows = [(i, i * 7919, 1, v, [leaf]) for i, (v, leaf) in enumerate(zip(vectors, leaf_of))]
    table = spark.createDataFrame(rows, "vec_id long, hash long, copies long, embedding array<double>, leaves array<long>")
    found = split_again(table, 0.9).collect()
    assert sorted(row["vec_id"] for row in found) == list(range(2550))
    sizes = Counter((leaf_of[row["vec_id"]], leaf) for row in found for leaf in row["leaves"])
    assert max(size for (old, _), size in sizes.items() if old == 1) < 400
    assert [size for (old, _), size in sizes.items() if old > 1] == [500, 50]
    assert len({leaf for _, leaf in sizes}) == len(sizes)


def groups_of_many(links, count):
    group = np.arange(count)
    a, b = np.array(links).T
    for _ in range(count):
        low = np.minimum(group[a], group[b])
        before = group.copy()
        np.minimum.at(group, a, low)
        np.minimum.at(group, b, low)
        if np.array_equal(before, group):
            return group.tolist()


def test_no_vectors(spark):
    assert similar_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).collect() == []


def test_vectors_of_every_length_are_compared(spark, monkeypatch):
    monkeypatch.setattr("tidewater.llm.near_vectors.LEAF_ROWS", 20)
    draw = np.random.default_rng(4)
    near = lambda width, count: (np.eye(width)[0] * 10 + draw.standard_normal((count, width)) * 0.1).tolist()
    vectors = near(2, 2) + near(3, 3) + near(8, 50) + near(9, 50) + [[1.0]] + [[0.0, 1.0]]
    table = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    found = [(row["n_links"], row["component_id"]) for row in sorted(similar_vectors(table).collect())]
    assert found == [(1, 0)] * 2 + [(2, 2)] * 3 + [(49, 5)] * 50 + [(49, 55)] * 50 + [(0, 105), (0, 106)]
