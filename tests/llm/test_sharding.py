import bisect
import zlib
from collections import Counter, defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidewater.llm import sharding
from tidewater.llm.sharding import RoomTree, best_fit, best_fit_into, number_rows, shard_documents, shard_groups, write_shards


@given(st.lists(st.tuples(st.booleans(), st.integers(0, 50))))
def test_room_tree_takes_the_tightest_fit(steps):
    tree, rooms = RoomTree(), []
    for number, (add, size) in enumerate(steps):
        if add:
            tree.add(size, number)
            bisect.insort(rooms, (size, number))
        else:
            at = bisect.bisect_left(rooms, (size, -1))
            assert tree.take_tightest(size) == (rooms.pop(at) if at < len(rooms) else None)


@given(st.lists(st.integers(1, 40), max_size=60))
def test_best_fit_keeps_the_capacity(sizes):
    shards = best_fit(sizes, 50)
    filled = [sum(s for s, shard in zip(sizes, shards) if shard == k) for k in range(max(shards, default=-1) + 1)]
    assert all(0 < total <= 50 for total in filled)
    # No two shards could be one.
    assert all(a + b > 50 for i, a in enumerate(filled) for b in filled[:i])


def test_best_fit_is_best_fit():
    assert best_fit([6, 5, 4, 3, 2], 10) == [0, 1, 0, 1, 1]
    assert best_fit([70, 5], 50) == [0, 1]
    assert best_fit([], 10) == best_fit_into([], 3) == []


def test_least_capacity():
    sizes = [7, 6, 5, 4, 4, 3, 3]  # 7 fits with none of the others into 8, so 9 is the least.
    shards = best_fit_into(sizes, 4)
    assert max(sum(s for s, k in zip(sizes, shards) if k == shard) for shard in range(4)) == 9


def test_shards_of_odd_texts(documents, odd_texts):
    texts = [*odd_texts, *(f"text {i} " * (i % 17) for i in range(400))]
    rows = shard_documents(documents(texts), shards=4).collect()
    assert sorted(row["doc_id"] for row in rows) == list(range(len(texts)))
    shard_of = {}
    for row in rows:
        data = (texts[row["doc_id"]] or "").encode()
        assert (row["size"], row["text_crc32"]) == (len(data) + 1, zlib.crc32(data))
        assert shard_of.setdefault(data, row["shard"]) == row["shard"]
    for shard in range(4):
        slots = sorted(row["slot"] for row in rows if row["shard"] == shard)
        assert slots == list(range(len(slots)))


def test_near_equal_bytes(documents):
    rows = shard_documents(documents([f"{i} " * (1 + i % 40) for i in range(3000)]), shards=8).collect()
    bytes_of = [sum(row["size"] for row in rows if row["shard"] == shard) for shard in range(8)]
    assert max(bytes_of) - min(bytes_of) < 0.01 * max(bytes_of)


def test_fixed_capacity(documents):
    rows = shard_documents(documents([f"{i:09}" for i in range(1000)]), capacity=1000).collect()
    bytes_of = [sum(row["size"] for row in rows if row["shard"] == shard) for shard in range(10)]
    assert bytes_of == [1000] * 10


def test_no_documents(documents):
    assert shard_documents(documents([]), shards=16).collect() == []


def test_numbering_in_parts(spark, monkeypatch):
    monkeypatch.setattr(sharding, "ROWS_PER_NUMBERING", 20)
    rows = spark.range(500).selectExpr("1 as doc_id", "1L as size", "0L as text_crc32", "cast(id % 3 as int) as shard", "id as row")
    for shard in range(3):
        found = [row["slot"] for row in number_rows(rows).where(f"shard = {shard}").collect()]
        assert sorted(found) == list(range(len(found)))


@pytest.mark.parametrize("limit", [{"shards": 11}, {"capacity": 2000}])
def test_many_shards_are_packed_in_several_tasks(spark, monkeypatch, limit):
    monkeypatch.setattr(sharding, "SHARDS_PER_TASK", 4)
    monkeypatch.setattr(sharding, "GROUPS_PER_BLOCK", 100)
    sizes = {group: 1 + group * 7 % 50 for group in range(900)}
    found = shard_groups(spark.createDataFrame(list(sizes.items()), "group long, size long"), **limit).collect()
    assert sorted(row["group"] for row in found) == list(sizes)
    filled = Counter()
    for row in found:
        filled[row["shard"]] += sizes[row["group"]]
    assert sorted(filled) == list(range(len(filled)))
    total = sum(sizes.values())
    if "shards" in limit:
        assert len(filled) == 11 and max(filled.values()) < 1.3 * total / 11
    else:
        # At most one partly filled shard for each task.
        assert max(filled.values()) <= 2000 and len(filled) <= -(-total // 2000) + 3


def test_sixteen_shards_of_the_table(spark, sf001):
    texts = {row["doc_id"]: (row["text"] or "").encode() for row in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    rows = sharding.document_shards_job(spark, sf001).collect()
    assert sorted(row["doc_id"] for row in rows) == sorted(texts)
    slots, filled, shard_of = defaultdict(list), Counter(), {}
    for row in rows:
        text = texts[row["doc_id"]]
        assert (row["size"], row["text_crc32"], row["law"], row["grown_shard"]) == (len(text) + 1, zlib.crc32(text), "bytes", None)
        assert shard_of.setdefault(text, row["shard"]) == row["shard"]
        slots[row["shard"]].append(row["slot"])
        filled[row["shard"]] += row["size"]
    assert sorted(slots) == list(range(16)) and all(sorted(found) == list(range(len(found))) for found in slots.values())
    assert max(filled.values()) - min(filled.values()) < 0.01 * max(filled.values())


def test_written_shards_hold_whole_rows(documents, odd_texts, tmp_path):
    docs = documents([*odd_texts, *(f"text {i}" for i in range(50))]).withColumn("shard", F.lit("x"))
    write_shards(docs, f"{tmp_path}/out", shards=3)
    found = docs.sparkSession.read.parquet(f"{tmp_path}/out")
    own = [name for name in docs.columns if name != "shard"]
    assert sorted(map(repr, found.select(own).collect())) == sorted(map(repr, docs.select(own).collect()))
    assert found.groupBy("text").agg(F.count_distinct("shard").alias("shards")).where("shards > 1").count() == 0
