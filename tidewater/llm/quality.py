"""Judges the quality of documents from their text and from what else their site holds."""

from __future__ import annotations

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.lookups import with_lookup
from tidewater.session import cut_lineage

TRAINING_ROWS = 20_000
ACCEPTED_FROM = 0.5
SURE = 1e-4
FEATURES = ["size", "capitals", "signs", "digits", "word_length", "short_words", "variety", "doubled", "repeated_lines"]


def text_features(text: Column) -> dict[str, Column]:
    """Shape of a text: how long, and which shares of it are capitals, signs, digits, short or repeated words."""
    text = F.coalesce(text, F.lit(""))
    words, lines = F.split(F.trim(text), r"\s+"), F.split(text, "\n")
    chars, count = F.greatest(F.length(text), F.lit(1)), F.size(words)
    of_chars = lambda pattern: F.regexp_count(text, F.lit(pattern)) / chars
    of_words = lambda pattern: F.regexp_count(text, F.lit(pattern)) / count
    found = {
        "size": F.log1p(count),
        "capitals": of_chars(r"\p{Lu}"),
        "signs": of_chars(r"""[^\p{L}\p{N}\s.,;:?'"()-]"""),
        "digits": of_chars("[0-9]"),
        "word_length": F.log1p(chars / count),
        "short_words": of_words(r"(?<!\S)\p{L}{1,3}(?!\S)"),
        "variety": F.size(F.array_distinct(words)) / F.sqrt(count),
        "doubled": of_words(r"(?<!\S)(\S++)(?=\s\1(?!\S))"),
        "repeated_lines": 1 - F.size(F.array_distinct(lines)) / F.size(lines),
    }
    return {name: column.cast("double") for name, column in found.items()}


def measured(docs: DataFrame, host: str, path: str, *kept: Column) -> DataFrame:
    """``kept`` columns, the site's host and path ("" for null) and the features of each row's text."""
    sites = [F.coalesce(F.col(name).cast("string"), F.lit("")).alias(to) for name, to in ((host, "host"), (path, "path"))]
    return docs.select(*kept, *sites, *(column.alias(name) for name, column in text_features(F.col("text")).items()))


def train_quality_model(rows: DataFrame, labels: DataFrame, most: int = TRAINING_ROWS) -> PipelineModel | None:
    """Logistic regression of ``labels`` (doc_id, quality 0 or 1) on the features of ``rows``.

    At most ``most`` labelled rows are used, chosen by a hash of doc_id, so that training takes the same time at
    any size. Labels that are null are left out. None if no row has a label.
    """
    good = labels.where("quality is not null and doc_id is not null").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    sample = cut_lineage(rows.join(good, "doc_id").orderBy(F.xxhash64("doc_id"), "size").limit(most))
    if sample.isEmpty():
        return None
    inputs = VectorAssembler(inputCols=FEATURES, outputCol="inputs")
    model = LogisticRegression(
        featuresCol="inputs", labelCol="quality", probabilityCol="chances", rawPredictionCol="odds", predictionCol="class",
        regParam=0.001, maxIter=50,
    )
    return Pipeline(stages=[inputs, model]).fit(sample)


def with_evidence(rows: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Replaces the features by ``evidence``: the chance of good quality from the text alone, even without a model."""
    if model is None:
        return rows.withColumn("evidence", F.lit(0.5)).drop(*FEATURES)
    chance = vector_to_array("chances")[1]
    used = [*FEATURES, "inputs", "odds", "chances", "class"]
    return model.transform(rows).withColumn("evidence", F.greatest(F.lit(SURE), F.least(F.lit(1 - SURE), chance))).drop(*used)


def site_quality(judged: DataFrame) -> tuple[DataFrame, float]:
    """Posterior share of good documents of every (host, path), and the share among all documents.

    Each host's share is drawn towards the global one, and each path's towards its host's. How strongly follows
    from the data: where sites differ little beyond chance, the prior counts as many documents; where they
    differ much, as few. A site with few documents so stays near what is above it.
    """
    paths = cut_lineage(judged.groupBy("host", "path").agg(F.count("*").alias("rows"), F.sum("evidence").alias("good")))
    hosts = paths.groupBy("host").agg(F.sum("rows").alias("host_rows"), F.sum("good").alias("host_good"))
    total = paths.agg(F.sum("good") / F.sum("rows")).first()[0]
    overall = min(1 - SURE, max(SURE, 0.5 if total is None else total))
    host_weight = prior_weight(hosts, F.col("host_good"), F.col("host_rows"), F.lit(overall))
    both = paths.join(hosts.withColumn("host_weight", F.lit(host_weight)), "host")
    both = both.withColumn("host_share", shrunk("host_good", "host_rows", "host_weight", F.lit(overall)))
    path_weight = prior_weight(both, F.col("good"), F.col("rows"), F.col("host_share"))
    both = both.withColumn("path_weight", F.lit(path_weight))
    return both.withColumn("path_share", shrunk("good", "rows", "path_weight", F.col("host_share"))), overall


def shrunk(good: str, rows: str, weight: str, parent: Column, without: Column | None = None) -> Column:
    """Share of good rows, drawn towards the ``parent`` share; ``without`` is the evidence of one row to leave out."""
    others = F.col(rows) if without is None else F.col(rows) - 1
    found = F.col(good) if without is None else F.greatest(F.col(good) - without, F.lit(0.0))
    return (found + F.col(weight) * parent) / (others + F.col(weight))


def prior_weight(groups: DataFrame, good: Column, rows: Column, parent: Column) -> float:
    """Documents that the prior counts as, from how far the groups' shares lie from their parents' (moments).

    Between 1 and a million; a million if the groups differ by no more than chance.
    """
    chance = parent * (1 - parent)
    apart = rows * F.pow(good / rows - parent, 2) - chance
    spread, scale, binomial = groups.agg(F.sum(apart), F.sum(rows - 1), F.avg(chance)).first()
    between = spread / scale if scale else 0.0
    return float(min(1e6, max(1.0, (binomial or 0.0) / between - 1))) if between > 0 else 1e6


def judge_sites(rows: DataFrame, sites: DataFrame, overall: float) -> DataFrame:
    """Joins each row's evidence with that of the site's other rows: their odds multiply, and the global odds count once."""
    odds = lambda share: F.log(share / (1 - share))
    total = odds(F.col("evidence")) + odds(F.col("path_share")) - math.log(overall / (1 - overall))
    quality = 1 / (1 + F.exp(-total))
    own = F.col("evidence")
    joined = with_lookup(rows, sites.drop("host_share", "path_share"), ["host", "path"])
    joined = joined.withColumn("host_share", shrunk("host_good", "host_rows", "host_weight", F.lit(overall), own))
    joined = joined.withColumn("path_share", shrunk("good", "rows", "path_weight", F.col("host_share"), own))
    joined = joined.drop("host_good", "host_rows", "host_weight", "good", "rows", "path_weight")
    return joined.withColumn("quality", quality).withColumn("accepted", quality >= ACCEPTED_FROM)


def judge_documents(docs: DataFrame, labels: DataFrame, host: str = "source", path: str = "lang") -> DataFrame:
    """Quality of every row of ``docs`` (doc_id, text, and the columns that ``host`` and ``path`` name).

    Returns ``evidence`` (from the text), ``host_share`` and ``path_share`` (posterior shares of good documents
    of the site and its section, without the document itself), ``quality`` (all of it together) and ``accepted`` (0.5
    or more). Null texts count as empty; null hosts and paths are a site of their own; repeated rows are each judged.
    If no document has a label, nothing tells good from bad: all have a quality of 0.5 and are accepted.
    """
    rows = cut_lineage(measured(docs, host, path, F.col("doc_id")))
    judged = with_evidence(rows, train_quality_model(rows, labels))
    sites, overall = site_quality(judged)
    return judge_sites(judged, sites, overall)


def good_documents(docs: DataFrame, labels: DataFrame, host: str = "source", path: str = "lang") -> DataFrame:
    """The accepted rows of ``docs`` with all their columns."""
    rows = cut_lineage(measured(docs, host, path, F.col("doc_id")))
    model = train_quality_model(rows, labels)
    sites, overall = site_quality(with_evidence(rows, model))
    whole = with_evidence(measured(docs, host, path, F.struct("*").alias("row")), model)
    return judge_sites(whole, sites, overall).where("accepted").select("row.*")


def document_quality_job(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of all documents, learned from the labels table; a site is a source, its sections are languages."""
    docs, labels = (spark.read.parquet(f"{folder}/{table}.parquet") for table in ("documents", "labels"))
    return judge_documents(docs, labels)
