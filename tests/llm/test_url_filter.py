from pyspark.sql import functions as F

from tidewater.llm.url_filter import CRAWL_RULES, UNWANTED, WANTED, judge_urls, train_url_model, grams, host_and_path


def judged(spark, urls, rules=CRAWL_RULES):
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").selectExpr("*", "'x' as host", "1 as odds")
    return [tuple(row)[1:] for row in sorted(judge_urls(pages, rules).collect())]


def test_parts_and_rules(spark):
    found = judged(
        spark,
        [
            "https://News.Example.ORG/en/77?x=1",
            "http://example.org/en/12#top",
            "http://a.example.org/es/",
            "http://notexample.org/es/5",
            "http://museum.com/fr/1",
            "http://museum.com/de/1",
            "http://museum.org",
            "x://y://museum.org/a",
            "http://org/",
        ],
    )
    assert found[:6] == [
        ("news.example.org", "/en/77", "org/", "allow"),
        ("example.org", "/en/12", "example.org/en/1", "block"),
        ("a.example.org", "/es/", "example.org/es/", "block"),
        ("notexample.org", "/es/5", "org/", "allow"),
        ("museum.com", "/fr/1", "com/fr/", "allow"),
        ("museum.com", "/de/1", "com/de/", "block"),
    ]
    assert found[6][:3] == ("museum.org", "", None)
    assert found[7][:3] == ("y:", "//museum.org/a", None)
    assert found[8][2:] == ("org/", "allow")


def test_odd_addresses(spark):
    urls = [None, "", "no scheme.org/fr/", "://", "http://" + "a" * 20_000, "http://é.ÀB.com/\n/x", None]
    found = judged(spark, urls)
    assert [row[:2] for row in found[:4]] == [("", "")] * 4
    assert found[5][:2] == ("é.Àb.com", "/\n/x")
    assert {row[3] for row in found} <= {"allow", "block"} and found[0] == found[6]
    assert judged(spark, []) == []


def test_held_out_hosts(spark):
    """Trained on two thirds of the labelled hosts, the model tells apart most of the others."""
    rows = [(f"http://{host}/en/1", float(label)) for label, hosts in ((1, UNWANTED), (0, WANTED)) for host in hosts.split()]
    table = spark.createDataFrame(rows, "url string, label double").coalesce(1)
    held_out = F.pmod(F.xxhash64("url"), F.lit(3)) == 0
    model = train_url_model(table.where(~held_out))
    tested = model.transform(table.where(held_out).select("label", grams(*host_and_path(F.col("url"))).alias("grams")))
    assert tested.agg(F.avg((F.col("unwanted") == F.col("label")).cast("double"))).first()[0] >= 0.75
