import hashlib
import random

from pyspark.sql import functions as F

from tidewater.llm.fill_in_middle import fill_in_middle, fill_in_middle_job, restored_texts


def expected(doc_id, text, seed=1):
    """(n, form, prefix_chars, middle_chars, output), worked out on the text itself."""
    text = text or ""
    digits = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digits[8 * i : 8 * i + 8], 16) for i in range(4))
    low, high = sorted((h1 % (len(text) + 1), h2 % (len(text) + 1)))
    prefix, middle, suffix = text[:low], text[low:high], text[high:]
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or h3 % 100 >= 90:
        return len(text), "plain", None, None, text
    if h4 % 100 < 20:
        return len(text), "spm", low, high - low, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(text), "psm", low, high - low, f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_texts_take_the_drawn_form_and_come_back(spark, documents, odd_texts):
    draw = random.Random(4)
    texts = odd_texts + ["<P>", "a<S>b", "<", "<P", "P><M", ">>", "<S", "é", "😀"]
    texts += ["".join(draw.choices("ab<PSM>é中😀 ", k=draw.randint(1, 60))) for _ in range(400)]
    rows = restored_texts(fill_in_middle(documents(texts))).collect()
    assert len(rows) == len(texts)
    assert {row["form"] for row in rows} == {"plain", "psm", "spm"}
    for row in rows:
        text = texts[row["doc_id"]]
        assert row[1:6] == expected(row["doc_id"], text)
        assert row["restored"] == (text or "")


def test_null_ids_copies_and_another_seed(spark):
    table = spark.createDataFrame([(None, "some text"), (7, "twice"), (7, "twice")], "doc_id long, text string")
    rows = sorted(fill_in_middle(table, seed=5).collect(), key=str)
    wanted = [(i, *expected(i, text, 5)) for i, text in ((None, "some text"), (7, "twice"), (7, "twice"))]
    assert sorted(map(tuple, rows), key=str) == sorted(wanted, key=str)


def test_digests_of_a_whole_table(spark, documents, tmp_path):
    table = documents([f"text number {i}" for i in range(50)] + [None])
    table.write.parquet(f"{tmp_path}/documents.parquet")
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    texts = {row["doc_id"]: row["text"] for row in table.collect()}
    for row in fill_in_middle_job(spark, str(tmp_path)).collect():
        assert row["output_sha256"] == digest(expected(row["doc_id"], texts[row["doc_id"]])[-1])
        assert row["restored_sha256"] == digest(texts[row["doc_id"]] or "")


def test_empty_table(spark, documents):
    assert restored_texts(fill_in_middle(documents(["x"]).where(F.lit(False)))).count() == 0
