import os
import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from tidewater.llm.packing import Limits, WordEncoder, pack_examples, packed_sequences_job
from tidewater.llm.token_counts import TokenCounter, count_tokens

ALPHABET = [*"ab c'stdll 12\n\t  .,!éÉßΣσİ´́\u0085\x1c​中½²ᾳ😀　", "<|endoftext|>", "<|startoftext|>", "<|", "\r\n", "don't"]


def strange_texts(count):
    draw = random.Random(3)
    return ["".join(draw.choices(ALPHABET, k=draw.randint(0, 25))) for _ in range(count)] + ["a" * n for n in range(40)]


def test_counts_equal_the_library(vocabulary):
    texts = strange_texts(3000)
    library = Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    expected = [len(found.ids) for found in library.encode_batch(texts, add_special_tokens=False)]
    assert TokenCounter(vocabulary("byte_bpe_50k.json")).count(texts) == expected


def test_ids_equal_the_library(vocabulary):
    texts = strange_texts(3000)
    library = Tokenizer.from_file(vocabulary("word_bpe_49k.json"))
    expected = [found.ids for found in library.encode_batch(texts, add_special_tokens=False)]
    found = WordEncoder(vocabulary("word_bpe_49k.json")).encode(texts)
    assert [np.frombuffer(ids, dtype="<u4").tolist() for ids in found] == expected


def test_signs_next_to_letters(vocabulary):
    draw = random.Random(4)
    texts = ["".join(draw.choices("abÀé×÷İɏɐʰ12.,!'s|<> \n\xa0’", k=draw.randint(0, 12))) for _ in range(5000)]
    library = Tokenizer.from_file(vocabulary("word_bpe_49k.json"))
    expected = [found.ids for found in library.encode_batch(texts, add_special_tokens=False)]
    found = WordEncoder(vocabulary("word_bpe_49k.json")).encode(texts)
    assert [np.frombuffer(ids, dtype="<u4").tolist() for ids in found] == expected


def test_words_are_merged_once(vocabulary, monkeypatch):
    encoder, merged = WordEncoder(vocabulary("word_bpe_49k.json")), []
    merge = encoder.table.encode
    monkeypatch.setattr(encoder.table, "encode", lambda words: merged.extend(words) or merge(words))
    for text in "Some words", "some, words!", "(words), some's":
        encoder.encode([text])
    assert sorted(merged) == sorted([b"some", b"words", b",", b"!", b"(", b"),", b"'s"])


def test_count_rows(documents, odd_texts, vocabulary):
    library = Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    rows = count_tokens(documents(odd_texts), vocabulary("byte_bpe_50k.json")).collect()
    assert [row["doc_id"] for row in sorted(rows)] == list(range(len(odd_texts)))
    for row in rows:
        text = odd_texts[row["doc_id"]] or ""
        tokens = len(library.encode(text, add_special_tokens=False).ids)
        assert tuple(row)[1:] == (len(text.encode()), tokens, tokens > 1024)
    assert count_tokens(documents([]), vocabulary("byte_bpe_50k.json")).count() == 0


def check_packing(rows, ids_of, limits):
    """Every id lies in exactly one piece, and every sequence keeps the limits. Returns the sequences' lengths."""
    for doc_id, ids in ids_of.items():
        pieces = sorted((row for row in rows if row["doc_id"] == doc_id), key=lambda row: row["start"])
        assert [row["start"] for row in pieces] == [sum(row["length"] for row in pieces[:i]) for i in range(len(pieces))]
        assert sum(row["length"] for row in pieces) == len(ids)
        for row in pieces:
            data = np.array(ids[row["start"] : row["start"] + row["length"]], dtype="<u4").tobytes()
            assert (row["ids"], row["doc_tokens"]) == (data, len(ids))
    lengths = []
    for sequence in {row["sequence_id"] for row in rows}:
        pieces = sorted((row for row in rows if row["sequence_id"] == sequence), key=lambda row: row["offset"])
        lengths.append(sum(row["length"] for row in pieces))
        assert [row["offset"] for row in pieces] == [sum(row["length"] for row in pieces[:i]) for i in range(len(pieces))]
        assert lengths[-1] <= limits.tokens and len(pieces) <= limits.segments
        assert sum(row["loss_tokens"] for row in pieces) <= limits.loss_tokens
    return lengths


def test_packing_round_trip(documents, odd_texts, vocabulary):
    texts = [*odd_texts, *(f"some words {i} " * (i % 90) for i in range(300))]
    library = Tokenizer.from_file(vocabulary("word_bpe_49k.json"))
    ids_of = {i: [*library.encode(text or "", add_special_tokens=False).ids, 1] for i, text in enumerate(texts)}
    rows = pack_examples(documents(texts).coalesce(2), vocabulary("word_bpe_49k.json")).collect()
    lengths = check_packing(rows, ids_of, Limits())
    assert all(length & (length - 1) == 0 for length in lengths)
    assert pack_examples(documents([]), vocabulary("word_bpe_49k.json")).count() == 0


def test_digests_of_pieces(spark, documents, vocabulary, tmp_path, monkeypatch):
    monkeypatch.setenv("TOKENIZER_DIR", os.path.dirname(vocabulary("word_bpe_49k.json")))
    documents(["some words", None]).coalesce(1).write.parquet(f"{tmp_path}/documents.parquet")
    rows = packed_sequences_job(spark, str(tmp_path)).collect()
    pieces = pack_examples(spark.read.parquet(f"{tmp_path}/documents.parquet"), vocabulary("word_bpe_49k.json")).collect()
    assert sorted(row["ids_crc32"] for row in rows) == sorted(zlib.crc32(row["ids"]) for row in pieces)
    assert "ids" not in rows[0]


def test_instructions_keep_all_limits(spark, vocabulary):
    """Made-up prompts and answers: prompts bear no loss, and examples stay whole."""
    rows = [(i, f"question {i} " * (i % 30), f"answer {i} " * (1 + i % 20)) for i in range(300)]
    library = Tokenizer.from_file(vocabulary("word_bpe_49k.json"))
    encode = lambda text: library.encode(text, add_special_tokens=False).ids
    ids_of = {i: [*encode(prompt), *encode(answer), 1] for i, prompt, answer in rows}
    limits = Limits(tokens=512, segments=6, loss_tokens=200)
    examples = spark.createDataFrame(rows, "doc_id long, prompt string, text string")
    packed = pack_examples(examples, vocabulary("word_bpe_49k.json"), limits, prompt="prompt", cut=False).collect()
    check_packing(packed, ids_of, limits)
    assert len(packed) == len(rows)
    assert {row["doc_id"]: row["loss_tokens"] for row in packed} == {i: len(encode(answer)) + 1 for i, _, answer in rows}
