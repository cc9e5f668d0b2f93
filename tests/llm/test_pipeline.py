import random

import corpus_pipeline
from tidewater.llm.packing import WordEncoder

# Made up for this test.
KEY = "9f86d081884c7d659a2feaa0c55ad015a3bf4f1b"


def write(frame, folder, name):
    frame.coalesce(1).write.parquet(f"{folder}/{name}.parquet")


def test_all_stages(spark, documents, vocabulary, tmp_path):
    draw = random.Random(8)
    words = [f"{a}{b}" for a in ("ri", "mo", "ta", "lu", "se") for b in ("ver", "on", "ble", "na", "ll", "m")]
    clean = [" ".join(draw.choices(words, k=60)).capitalize() + "." for _ in range(120)]
    passage = " ".join(draw.choices(words, k=15))
    junk = [" ".join(f"{word}$$$ ###" for word in draw.choices(words, k=60)) for _ in range(40)]
    near = [clean[0].replace("river", "sea", 1), clean[1], f"{clean[2]} More"]
    texts = [*clean, *junk, *near, f"{clean[3]} {passage} {clean[4][::-1]}", f'{clean[5][:150]} token = "{KEY}" {clean[6][:150]}', None]
    write(documents(texts), tmp_path, "documents")
    labels = [(i, int(i < len(clean)), 0) for i in range(0, len(clean) + len(junk), 2)]
    write(spark.createDataFrame(labels, "doc_id long, quality int, toxic int"), tmp_path, "labels")
    write(spark.createDataFrame([(1, passage)], "item_id long, text string"), tmp_path, "benchmark")

    docs, seen = spark.read.parquet(f"{tmp_path}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path)).checkpoint()
        seen.append({row["doc_id"]: row["text"] for row in docs.collect()})
    good, distinct, decontaminated, safe = seen
    assert set(range(len(clean))) <= set(good) and not set(range(len(clean), len(clean) + len(junk))) & set(good)
    assert set(range(len(clean))) <= set(distinct) and len(distinct) <= len(clean) + 3
    assert passage in distinct[163] and passage not in decontaminated[163]
    assert KEY in decontaminated[164] and KEY not in safe[164]
    packed = corpus_pipeline.run(spark, str(tmp_path))
    ids = dict.fromkeys(safe, b"")
    for row in packed.orderBy("doc_id", "start").collect():
        ids[row["doc_id"]] += row["ids"]
    encoded = WordEncoder(vocabulary("word_bpe_49k.json")).encode([text or "" for text in safe.values()])
    assert ids == {doc_id: body + b"\x01\0\0\0" for doc_id, body in zip(safe, encoded)}
