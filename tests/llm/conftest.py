import os

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def vocabulary():
    """Path of a vocabulary file by name."""
    return lambda name: os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="session")
def documents(spark):
    """A documents table from texts, with columns that operators also use as names of their own."""

    def build(texts, first=0):
        rows = [(first + i, text, "en", f"site{i % 3}", len(text or "")) for i, text in enumerate(texts)]
        frame = spark.createDataFrame(rows, DOCUMENTS)
        return frame.selectExpr("*", "'x' as text_hash", "'x' as size", "'x' as `group`", "'x' as hash", "'x' as row")

    return build


@pytest.fixture(scope="session")
def odd_texts():
    """Null, empty and blank texts, no words, ties, copies, one very long text, and letters of many kinds."""
    return [
        None, "", "  \n ", "###", "one", "one", "One two three four five six.", "one two three four five six",
        "word " * 60_000, "naïve Straße ΟΔΟΣ İstanbul 中文   é é 😀", None, "a\tb\r\nc", "x" * 5000,
    ]
