"""Jobs over whole tables, compared with plain Python, brute force or held-out labels."""

import re
from html import unescape

import pytest
from pyspark.sql import functions as F
from test_near_duplicates import expected_classes

from tidewater.llm import html_text, near_duplicates, quality, secrets, url_filter


@pytest.fixture(scope="module")
def texts(spark, sf001):
    """Text by doc_id."""
    return {row["doc_id"]: row["text"] for row in spark.read.parquet(f"{sf001}/documents.parquet").orderBy("doc_id").collect()}


@pytest.fixture(scope="module")
def pages(spark, sf001):
    return {row["page_id"]: row for row in spark.read.parquet(f"{sf001}/pages.parquet").collect()}


def test_no_link_between_similar_documents_is_lost(spark, sf001, texts):
    ids = list(texts)
    wanted = [(ids[i], ids[group], links) for i, group, links in expected_classes(list(texts.values()))]
    rows = near_duplicates.similar_documents_job(spark, sf001).collect()
    assert sorted((row["doc_id"], row["class_id"], row["n_links"]) for row in rows) == wanted
    assert sum(links > 0 for _, _, links in wanted) > 50


def test_quality_of_documents_whose_labels_were_not_seen(spark, sf001):
    docs, labels = (spark.read.parquet(f"{sf001}/{name}.parquet") for name in ("documents", "labels"))
    held_out = F.pmod(F.xxhash64("doc_id"), F.lit(2)) == 0
    judged = quality.judge_documents(docs, labels.where(~held_out)).select("doc_id", "accepted")
    right, rows = judged.join(labels.where(held_out), "doc_id").agg(F.avg((F.col("accepted") == (F.col("quality") == 1)).cast("int")), F.count("*")).first()
    assert rows > 100 and right > 0.95


def test_rules_for_every_address(spark, sf001, pages):
    rules = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}
    verdicts = url_filter.url_verdicts_job(spark, sf001).collect()
    assert sorted(row["page_id"] for row in verdicts) == sorted(pages)
    for row in verdicts:
        rest = (pages[row["page_id"]]["url"] or "").partition("://")[2]
        host, path = re.fullmatch(r"([^/?#]*)([^?#]*).*", rest, re.DOTALL).groups()
        fits = [
            rule for rule in rules
            if f".{host.lower()}".endswith("." + rule.partition("/")[0]) and path.startswith("/" + rule.partition("/")[2])
        ]
        rule = max(fits, key=len, default=None)
        assert (row["host"], row["path"], row["rule"]) == (host.lower(), path, rule)
        assert row["verdict"] == rules[rule] if rule else row["verdict"] in ("allow", "block")


def test_article_of_every_page(spark, sf001, pages):
    """The tables' pages keep their text in one article element, whose blocks are paragraphs and headings."""
    found = {row["page_id"]: row for row in html_text.page_texts_job(spark, sf001).collect()}
    assert sorted(found) == sorted(pages)
    for page_id, page in pages.items():
        article = re.search(r"<article[^>]*>(.*?)</article>", page["html"], re.DOTALL)[1]
        article = re.sub(r"<!--.*?-->|<(script|style|aside|form|nav)\b.*?</\1>", "", article, flags=re.DOTALL)
        blocks = re.split(r"</?(?:p|h[1-6]|div|ul|ol|li|table|tr|td|th|blockquote|pre|section)\b[^>]*>", article)
        plain = [" ".join(unescape(re.sub(r"<br[^>]*>", " ", block)).split()) for block in (re.sub(r"<(?!br)[^>]*>", "", block) for block in blocks)]
        text = "\n".join(filter(None, plain))
        assert found[page_id]["text"] == text
        assert found[page_id]["n_chars"] == len(text)


def test_only_documents_with_secrets_change(spark, sf001, texts):
    found = secrets.secret_findings_job(spark, sf001).where("is_secret").collect()
    holders = {row["doc_id"] for row in found}
    clean = {row["doc_id"]: row["text"] for row in secrets.without_secrets(spark.read.parquet(f"{sf001}/documents.parquet")).collect()}
    assert holders and {doc_id for doc_id in texts if clean[doc_id] != texts[doc_id]} == holders
    assert all(row["candidate"] in texts[row["doc_id"]] for row in found)
