"""Counting over a bounded text collection: sentences and words of every document line."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions import UNICODE_SPACE, strip_unicode
from tidewater.functions.text import WHITESPACE_CHARS
from tidewater.sources import read_table

LINE_BREAK = r"\r\n|\r|\n"
SENTENCE_BREAK = rf"(?<=[.!?]){UNICODE_SPACE}+"

# The same white-space set for DuckDB's regular expressions.
_SPACE_SQL = r"[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def lines(docs: DataFrame, text: str = "text") -> DataFrame:
    """Every line of every document, stripped of surrounding white space; empty lines dropped."""
    ln = docs.select(F.explode(F.split(F.col(text), LINE_BREAK)).alias("line"))
    return ln.select(strip_unicode("line").alias("line")).filter(F.col("line") != "")


def _spaces(text_col: str, keep: str = "") -> Column:
    """Every white-space character except those in ``keep`` turned into a plain space (no regex)."""
    chars = "".join(c for c in WHITESPACE_CHARS if c not in keep)
    return F.translate(F.col(text_col), chars, " " * len(chars))


def sentence_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """Occurrences of each distinct sentence; a sentence ends at '.', '!' or '?' followed by white space.

    One regex pass cuts a whole document at line breaks and at sentence
    breaks; stripping each piece equals stripping each line first.
    """
    pieces = docs.select(F.explode(F.split(F.col(text), f"{LINE_BREAK}|{SENTENCE_BREAK}")).alias("s"))
    s = pieces.select(strip_unicode("s").alias("sentence")).filter(F.col("sentence") != "")
    return s.groupBy("sentence").agg(F.count(F.lit(1)).alias("count"))


def sentence_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    return sentence_counts(read_table(spark, folder, "documents"))


def word_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """Occurrences of each distinct word (a maximal run of non-white-space characters, kept as written).

    Every white-space character (line breaks included) becomes a plain space,
    the document is split at single spaces and the empty pieces between
    repeated spaces are dropped: one pass per document, no regex.
    """
    w = docs.select(F.explode(F.split(_spaces(text), " ")).alias("word")).filter(F.col("word") != "")
    return w.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def word_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    return word_counts(read_table(spark, folder, "documents"))


_LINES_SQL = f"""
WITH l AS (SELECT unnest(regexp_split_to_array(text, '\\r\\n|\\r|\\n')) AS line FROM documents),
t AS (SELECT regexp_replace(line, '^{_SPACE_SQL}+|{_SPACE_SQL}+$', '', 'g') AS line FROM l),
n AS (SELECT line FROM t WHERE line <> '')
"""

WORD_COUNTS_SQL = _LINES_SQL + f"""
SELECT word, count(*) AS count FROM (SELECT unnest(regexp_split_to_array(line, '{_SPACE_SQL}+')) AS word FROM n) GROUP BY word
"""

SENTENCE_COUNTS_SQL = _LINES_SQL + f"""
SELECT sentence, count(*) AS count
FROM (SELECT unnest(string_split(regexp_replace(line, '([.!?]){_SPACE_SQL}+', '\\1' || chr(57344), 'g'), chr(57344))) AS sentence FROM n)
GROUP BY sentence
"""
