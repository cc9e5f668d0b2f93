import tracemalloc

import numpy as np

from tidewater.llm.words import BASE, BYTE_VALUES, hashed_words, mixed


def expected(word):
    total = sum(int(BYTE_VALUES[byte]) * pow(BASE, i, 2**64) for i, byte in enumerate(word))
    return int(mixed(np.array([total % 2**64], dtype=np.uint64))[0])


def test_a_word_has_one_hash_wherever_it_stands():
    long = b"x" * 200_000
    texts = [b"", b"one two " * 30_000, long + b" one", b" ", "naïve two".encode() * 2, long]
    words = hashed_words(texts)
    found = [words.data[start:end] for start, end in zip(words.start.tolist(), words.end.tolist())]
    assert len(found) == 60_000 + 2 + 3 + 1
    known = {word: expected(word) for word in set(found)}
    assert words.hashes.tolist() == [known[word] for word in found]


def test_texts_without_words():
    assert len(hashed_words([]).hashes) == len(hashed_words([b"", b" ## "]).hashes) == 0


def test_hashing_takes_little_more_memory_than_the_words():
    text = b"seven letters " * 300_000
    tracemalloc.start()
    hashed_words([text])
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak < 20 * len(text)
