"""Allows or blocks web addresses by rules, and by a logistic regression where no rule fits."""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
GRAM_SIZES = (3, 4, 5)
HASHED_GRAMS = 1 << 15
# Chance of being unwanted from which an address is blocked: losing a good site costs more than keeping a bad one.
BLOCKED_FROM = 0.7

# The rules of the crawl: verdict, then host and path.
CRAWL_RULES = (
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
)

# Labelled addresses to train on when you have none of your own: hosts made up for this list.
UNWANTED = """
best-casino.com royal-casino-games.net casino-bonus.org online-casinos.info mega-slots.com poker-win.net
free-poker.org jackpot-winner.com sports-bets.com bets-online.net live-betting.org free-betting-tips.com
buy-pills.com pills-online.net diet-pills.org cheap-meds.com cheap-pharmacy.net viagra-shop.com
adult-videos.com adult-dating.net xxx-movies.org free-porn.com hot-sex-cams.net adults-only.info
spam-mail.com spam-links.net link-farm.org link-farms.com seo-spam.info content-farm.net
ads-server.com ads-network.net click-ads.org popup-ads.com ad-tracker.net tracking-pixel.com
track-clicks.org user-tracking.info affiliate-track.com banner-ads.net cheap-replica-watches.com fast-payday-loans.net
win-free-prizes.com free-gift-cards.org malware-download.net crack-serials.com casino-royale.net live-casino.com
slots-casino.com win-at-poker.org big-win.net free-slots.com bet-free.com best-bets.org cheap-pills-shop.info
generic-pills.com cheap-viagra.org adult-chat.net adult-toys.com xxx-adult.org spam-sender.com spam-blog.net
ads-click.com free-ads.net ad-farm.org track-ads.com web-track.net click-track.org cheap-loans.com cheap-handbags.net
"""
WANTED = """
daily-news.com city-library.org state-university.net history-museum.org cooking-recipes.com garden-notes.net
weather-report.org science-journal.com local-government.org open-source.net travel-diary.com music-school.org
book-reviews.com bicycle-repair.net health-advice.org children-stories.com railway-times.net math-lessons.org
photo-club.com river-valley.net mountain-huts.org language-course.com film-archive.org theatre-tickets.net
mountain-hiking.com old-maps.org chess-club.net painting-class.com family-dentist.net public-radio.org
bakery-on-main.com software-manual.org bird-watching.net village-council.org furniture-design.com marine-biology.org
winter-sports.net classical-concerts.com used-books.org data-journal.net kitchen-tools.com student-union.org
architecture-today.com legal-forum.net fresh-vegetables.org football-results.com computer-history.net poetry-evening.org
"""
PATHS = ("/", "/en/12", "/de/845.html", "/fr/9/", "/es/371", "/en/604/", "/about", "/2024/05/post-7")


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of an address; both empty for null and where there is no "://"."""
    host, path = (F.coalesce(F.regexp_extract(url, PARTS, i), F.lit("")) for i in (1, 2))
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def fitting_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """(verdict, rule) of the longest rule that fits, else null.

    A rule is a host and the start of a path, and fits the host itself and its subdomains. Each rule is an
    expression of its own, so this is for lists of up to some hundred rules.
    """
    fits = []
    for verdict, rule in sorted(rules, key=lambda r: -len(r[1])):
        name, _, start = rule.partition("/")
        same_host = (host == name) | host.endswith(f".{name}")
        found = F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))
        fits.append(F.when(same_host & path.startswith(f"/{start}"), found))
    return F.coalesce(*fits, F.lit(None).cast("struct<verdict: string, rule: string>"))


def grams(host: Column, path: Column) -> Column:
    """Character n-grams of host and path, marked with where they come from. Digits are all alike."""
    found = []
    for mark, text in (("h", F.concat(F.lit("."), host, F.lit("/"))), ("p", path)):
        text = F.regexp_replace(text, "[0-9]+", "0")
        for size in GRAM_SIZES:
            starts = F.when(F.length(text) >= size, F.sequence(F.lit(1), F.length(text) - size + 1))
            cut = lambda i: F.concat(F.lit(mark), F.substring(text, i, F.lit(size)))
            found.append(F.coalesce(F.transform(starts, cut), F.array().cast("array<string>")))
    return F.concat(*found)


def starter_urls(spark: SparkSession) -> DataFrame:
    """(url, label) with 1 for unwanted: the lists above, each host with two of the same neutral paths."""
    rows = []
    for label, hosts in ((1.0, UNWANTED), (0.0, WANTED)):
        for i, host in enumerate(hosts.split()):
            rows += [(f"http://{host}{PATHS[(i + k) % len(PATHS)]}", label) for k in (0, 3)]
    return spark.createDataFrame(rows, "url string, label double").coalesce(1)


def train_url_model(labelled: DataFrame) -> PipelineModel:
    """Logistic regression on hashed n-grams, from labelled addresses (url, label: 1 for unwanted)."""
    inputs = labelled.select(grams(*host_and_path(F.col("url"))).alias("grams"), "label")
    hashing = HashingTF(inputCol="grams", outputCol="hashed", numFeatures=HASHED_GRAMS, binary=True)
    model = LogisticRegression(
        featuresCol="hashed", predictionCol="unwanted", probabilityCol="chances", rawPredictionCol="odds",
        regParam=0.01, standardization=False, maxIter=50, threshold=BLOCKED_FROM,
    )
    return Pipeline(stages=[hashing, model]).fit(inputs)


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]] = (), labelled: DataFrame | None = None) -> DataFrame:
    """One row per row of ``pages`` (page_id, url): host, path, the rule that fits and the verdict.

    The longest fitting rule decides; without one, the model trained from ``labelled`` (by default
    ``starter_urls``) does. Addresses that are null or have no "://" have an empty host and path, which the
    model judges like any other. Repeated rows are kept; other columns are not read.
    """
    model = train_url_model(starter_urls(pages.sparkSession) if labelled is None else labelled)
    host, path = F.col("host"), F.col("path")
    parts = pages.select("page_id", *(part.alias(name) for part, name in zip(host_and_path(F.col("url")), ("host", "path"))))
    ruled = parts.withColumns({"fit": fitting_rule(host, path, rules), "grams": grams(host, path)})
    judged = F.when(F.col("unwanted") == 1, "block").otherwise("allow")
    return model.transform(ruled).select(
        "page_id", "host", "path", F.col("fit.rule").alias("rule"), F.coalesce("fit.verdict", judged).alias("verdict")
    )


def url_verdicts_job(spark: SparkSession, folder: str) -> DataFrame:
    """A verdict for the address of every page, under the crawl's rules."""
    return judge_urls(spark.read.parquet(f"{folder}/pages.parquet"), CRAWL_RULES)
