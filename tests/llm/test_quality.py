import random

from pyspark.sql import functions as F

from tidewater.llm.quality import good_documents, judge_documents, site_quality

WORDS = "the of and river house garden morning window yellow table children village mountain paper story letter".split()


def text(draw, good):
    words = draw.choices(WORDS, k=draw.randint(20, 80))
    if good:
        return " ".join(words).capitalize() + "."
    return " ".join(draw.choice([f"{word}$$$", f"{word.upper()}!!", "| x |", "### 123"]) for word in words)


def corpus(spark, count=600):
    """Made-up documents, good and bad, from a good, a bad and some small sites; every second one is labelled."""
    draw, rows, labels = random.Random(4), [], []
    for i in range(count):
        site = draw.choice(["good.org", "bad.org", f"small{i}.org"])
        good = draw.random() < {"good.org": 0.95, "bad.org": 0.1}.get(site, 0.6)
        rows.append((i, text(draw, good), "en", site, good))
        if i % 2:
            labels.append((i, int(good), None))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, good boolean")
    return docs.selectExpr("*", "1 as quality", "2 as evidence"), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")


def test_held_out_accuracy(spark):
    docs, labels = corpus(spark)
    judged = judge_documents(docs, labels).join(docs.select("doc_id", "good"), "doc_id").where("doc_id % 2 = 0")
    assert judged.agg(F.avg((F.col("accepted") == F.col("good")).cast("double"))).first()[0] > 0.97


def test_small_sites_stay_near_the_global_share(spark):
    rows = [("large", "a", 0.9)] * 500 + [("poor", "a", 0.1)] * 500 + [("one", "a", 0.9), ("one", "b", 0.9)]
    sites, overall = site_quality(spark.createDataFrame(rows, "host string, path string, evidence double"))
    share = {(row["host"], row["path"]): row["path_share"] for row in sites.collect()}
    assert abs(overall - 0.5) < 0.01
    assert share["large", "a"] > 0.89 and share["poor", "a"] < 0.11
    assert overall < share["one", "a"] < share["large", "a"]


def test_odd_documents(spark, documents, odd_texts):
    docs, labels = corpus(spark, 200)
    odd = documents(odd_texts, first=1000).select(*docs.columns[:4], F.lit(True).alias("good"), "size", "row")
    odd = odd.withColumn("source", F.when(F.col("doc_id") % 2 == 0, F.col("source")))
    both = docs.unionByName(odd.drop("size", "row"), allowMissingColumns=True)
    assert judge_documents(both, labels).where("quality is null or accepted is null").count() == 0
    assert judge_documents(both, labels).count() == 200 + len(odd_texts)
    kept = good_documents(both, labels)
    assert kept.columns == both.columns and 0 < kept.count() < both.count()


def test_empty_and_unlabelled_documents(spark):
    docs, labels = corpus(spark, 40)
    for none in (labels.limit(0), labels.withColumn("doc_id", F.col("doc_id") + 1000), labels.withColumn("quality", F.lit(None).cast("int"))):
        assert {(row["quality"], row["accepted"]) for row in judge_documents(docs, none).collect()} == {(0.5, True)}
        assert good_documents(docs, none).count() == 40
    assert judge_documents(docs.limit(0), labels).count() == good_documents(docs.limit(0), labels).count() == 0
    for quality in (0, 1):
        judged = judge_documents(docs, labels.withColumn("quality", F.lit(quality)))
        assert {row["accepted"] for row in judged.collect()} == {bool(quality)}


def test_a_document_is_no_evidence_about_its_own_site(spark):
    docs, labels = corpus(spark, 200)
    small = judge_documents(docs, labels).where("host like 'small%'")
    # A site of one document says as much as no site.
    assert small.select(F.round("path_share", 9)).distinct().count() == 1
