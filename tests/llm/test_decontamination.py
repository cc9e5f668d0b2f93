import random
import re

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from tidewater.llm import decontamination
from tidewater.llm.decontamination import FmIndex, cut_out, find_passages, phrase_blocks, suffix_order, without_passages

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = {code: code + 32 for code in range(ord("A"), ord("Z") + 1)}


def expected_hits(text, items, window):
    """(words, hit words, item ids) by comparing every window with every place."""
    words = WORD.findall((text or "").translate(LOWER))
    hit, found = set(), set()
    for item_id, item in items:
        other = WORD.findall((item or "").translate(LOWER))
        size = min(window, len(other))
        for i in range(len(other) - size + 1) if size else ():
            for j in range(len(words) - size + 1):
                if words[j : j + size] == other[i : i + size]:
                    hit.update(range(j, j + size))
                    found.add(str(item_id))
    return len(words), len(hit), sorted(found)


@given(st.lists(st.integers(2, 6), max_size=40), st.lists(st.integers(2, 7), min_size=1, max_size=4))
def test_index_finds_every_occurrence(symbols, phrase):
    text = np.array([*symbols, 0])
    order = suffix_order(text).tolist()
    assert order == sorted(range(len(text)), key=lambda i: text[i:].tolist())
    rows = np.array([[0] * (5 - len(phrase)) + phrase])
    _, places = FmIndex(text).find(rows, np.array([len(phrase)]))
    assert sorted(places.tolist()) == [i for i in range(len(symbols)) if symbols[i : i + len(phrase)] == phrase]


def benchmark_of(spark, items):
    return spark.createDataFrame(items, "item_id long, text string").selectExpr("*", "'x' as doc_id")


def test_equals_comparison_of_all_windows(spark, documents, odd_texts):
    draw = random.Random(2)
    words = ["la", "Der", "das", "été", "THE", "of", "x1", "to"]
    text = lambda low, high: " ".join(draw.choices(words, k=draw.randint(low, high)))
    items = [(i, text(2, 9)) for i in range(20)] + [(7, "of, the. LA"), (20, None), (21, "..."), (None, "été été été")]
    texts = [*odd_texts[:8], *odd_texts[9:], *(text(0, 60) for _ in range(150))]
    found = find_passages(documents(texts), benchmark_of(spark, items), window=4).collect()
    for row in found:
        assert (row["n_words"], row["n_hit"], row["items"]) == expected_hits(texts[row["doc_id"]], items, 4)
    assert len(found) == len(texts)


def test_a_large_benchmark_is_read_in_blocks(spark, documents, monkeypatch):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 300)
    draw = random.Random(4)
    text = lambda count: " ".join(draw.choices("abcdefgh", k=count))
    items = [(i, text(draw.randint(0, 40))) for i in range(60)] + [(60, text(900))]
    texts = [text(draw.randint(0, 80)) for _ in range(60)]
    benchmark = benchmark_of(spark, items)
    assert len(phrase_blocks(benchmark, 4)) > 5
    for row in find_passages(documents(texts), benchmark, window=4).collect():
        assert (row["n_words"], row["n_hit"], row["items"]) == expected_hits(texts[row["doc_id"]], items, 4)


def test_only_passages_are_cut_out(spark, documents):
    passage = "one two three four five six seven eight nine ten eleven"
    texts = [f"Before, {passage.upper()}! After é.", passage, None, "clean text", f"{passage} é {passage}", passage[:40]]
    docs = documents(texts)
    rows = without_passages(docs, benchmark_of(spark, [(1, passage)])).orderBy("doc_id").collect()
    kept = {row["doc_id"]: row["text"] for row in rows}
    assert kept == {0: "Before, ! After é.", 2: None, 3: "clean text", 4: " é ", 5: passage[:40]}
    assert [row["n_chars"] for row in rows] == [len(row["text"] or "") for row in rows]
    assert rows[0].__fields__ == docs.columns


def test_empty_tables(spark, documents):
    nothing = benchmark_of(spark, [])
    assert [row["n_hit"] for row in find_passages(documents(["a b c"]), nothing).collect()] == [0]
    assert find_passages(documents([]), benchmark_of(spark, [(1, "a b")])).count() == 0


def test_spans_are_bytes():
    assert cut_out("éa b", [(0, 3)]) == " b"
