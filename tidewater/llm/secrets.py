"""Finds secrets in documents: patterns propose, and a random forest removes false positives.

Everything that touches documents is a Spark SQL expression or a Spark ML model.
"""

from __future__ import annotations

import random
import string
from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# A run of key characters that no other key character precedes.
CANDIDATE = r"(?<![A-Za-z0-9+/_.-])[A-Za-z0-9+/_.-]{16,}+={0,2}"
WORDS_BEFORE, WORDS_AFTER, CONTEXT = 4, 2, 200
REPLACEMENT = "[secret]"

SECRET_WORDS = "token|secret|passw|pwd|api.?key|access.?key|private|credential|auth|bearer|signature"
# A secret word and an assignment sign, or a user name in an address or a command line, and the value after them.
NAMED = rf"(?i:{SECRET_WORDS})[A-Za-z0-9_-]{{0,20}}[\"'`]?\s*(?::=|=>|[:=])\s*[\"'`]?"
LOGIN = r"(?:://[^\s:/@]{0,60}:(?=[^\s/@]{1,200}@)|\s(?:-u|--user)[ =][\"']?[^\s:\"']{1,60}:)"
# Up to its closing quote, or without marks at its end. Without quotes, a plain word is prose: "the secret: patience".
PROSE = r"(?![A-Za-z][a-z]{0,20}(?:[-'\u2019][a-z]{1,20}){0,3}(?:[\s\"'`,;.:!?)\]}>&]|$))"
VALUE = rf"""(?:(?<=")[^"\s]+|(?<=')[^'\s]+|(?<=`)[^`\s]+|(?<!["'`]){PROSE}[^\s"'`:=>][^\s"'`]*(?<![,;.)\]}}>&]))"""
ASSIGNED = f"({NAMED})({VALUE})"
# A quoted password can have several words.
PHRASE = r"""((?i:passw|pwd|pass.?phrase)[A-Za-z0-9_-]{0,20}["'`]?\s*(?::=|=>|[:=])\s*["'`])((?<=")[^"\n]{1,200}(?=")|(?<=')[^'\n]{1,200}(?=')|(?<=`)[^`\n]{1,200}(?=`))"""
KEY_BLOCK = (
    r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----"
    r"(?:[\s\S]{0,20000}?-----END [A-Z ]{0,40}PRIVATE KEY-----|(?:\s+[A-Za-z0-9+/=]{16,})*+)"
)
ANY = f"({KEY_BLOCK})|{PHRASE}|{ASSIGNED}|({LOGIN})([^\\s@\"']+)|({CANDIDATE})"
LOGIN_BEFORE = r"(?:://[^\s:/@]*|(?:-u|--user)[ =][\"']?[^\s:\"']+):$"
# Every match of ANY that is no run of key characters has one of these.
HINTS = [":", "=", "-----BEGIN"]
BEGIN, END = "\u0001", "\u0002"  # marks around a candidate while a text is worked on
MARKED = f"$2$4$6{BEGIN}$1$3$5$7$8{END}"
HARMLESS_WORDS = "commit|sha-?[0-9]|md5|checksum|hash|digest|uuid|guid|revision|etag|build|version|image|file|page|order|isbn"
PLACEHOLDERS = "x{4,}|0{6,}|(.)\\1{5,}|12345|abcdef|example|sample|your|change|dummy|placeholder"
TEST_PATHS = "test|example|sample|doc|fixture|mock|demo"
# Common words and endings of prose, file names and code, longest first, to measure how much of a candidate they cover.
DICTIONARY = (
    "application|information|management|international|production|department|configuration|development|"
    "document|service|version|release|content|default|example|product|project|network|account|message|article|"
    "report|update|system|online|public|search|static|assets|images|upload|github|master|module|source|style|"
    "index|image|files|table|order|house|world|under|first|after|other|their|there|which|about|would|tion|ment|"
    "with|from|this|that|have|json|html|http|data|user|test|main|page|blog|news|item|name|type|list|view|"
    "the|and|ing|for|ers|ent|ion|com|org|net|www|est|pre|con|ate|all|her|ver"
)
FEATURES = [
    "length", "changes", "digits", "capitals", "hexadecimal", "variety", "vowels", "dictionary", "marks",
    "placeholder", "secret_word", "harmless_word", "assigned", "test_path",
]


def may_hold_secrets(text: Column) -> Column:
    """Whether a text has a candidate. Without a sign that goes with assigned values, only runs are looked for."""
    hints = [text.contains(hint) for hint in HINTS]
    found = text.rlike(CANDIDATE) | (reduce(lambda a, b: a | b, hints) & text.rlike(ANY))
    return F.coalesce(found, F.lit(False))


def _share(pattern: str, of: Column) -> Column:
    return F.regexp_count(of, F.lit(pattern)) / F.length(of)


def with_features(findings: DataFrame) -> DataFrame:
    """Adds the forest's inputs to findings (candidate, before, after, path); null texts count as empty."""
    value = F.col("candidate")
    small = F.lower(value)
    near = F.lower(F.concat_ws(" ", "before", "after"))
    uncovered = F.length(F.regexp_replace(small, DICTIONARY, ""))
    kinds = "(?<=[a-z])(?=[A-Z0-9])|(?<=[A-Z])(?=[a-z0-9])|(?<=[0-9])(?=[A-Za-z])"
    return findings.withColumns(
        {
            "length": F.length(value),
            "changes": _share(kinds, value),
            "digits": _share("[0-9]", value),
            "capitals": _share("[A-Z]", value),
            "hexadecimal": value.rlike("^([0-9a-f]+|[0-9A-F]+)$"),
            "variety": F.size(F.array_distinct(F.split(value, ""))) / F.length(value),
            "vowels": _share("[aeiou](?=[b-df-hj-np-tv-z])", small),
            "dictionary": 1 - uncovered / F.length(value),
            "marks": _share("[./_-]", value),
            "placeholder": small.rlike(PLACEHOLDERS),
            "secret_word": near.rlike(SECRET_WORDS) | F.coalesce("before", F.lit("")).rlike(LOGIN_BEFORE),
            "harmless_word": near.rlike(HARMLESS_WORDS),
            "assigned": F.coalesce("before", F.lit("")).rlike("[:=]\\s*[\"'`]?$"),
            "test_path": F.lower(F.coalesce("path", F.lit(""))).rlike(TEST_PATHS),
        }
    ).withColumns({name: F.coalesce(F.col(name).cast("double"), F.lit(0.0)) for name in FEATURES})


def starter_findings(spark: SparkSession, each: int = 40) -> DataFrame:
    """Labelled findings to train on when you have none of your own.

    All values are made up: random characters in the shapes of keys, and the usual false alarms (digests,
    identifiers, file names, addresses, placeholders). ``each`` sets how many of each shape there are.
    """
    draw = random.Random(7)
    chars = lambda alphabet, low, high: "".join(draw.choices(alphabet, k=draw.randint(low, high)))
    letters, hexes = string.ascii_letters + string.digits, "0123456789abcdef"
    word = lambda: draw.choice(DICTIONARY.split("|")[:60])
    secret_names = ["token", "secret", "password", "api_key", "access key", "auth token", "private key", "credentials"]
    harmless_names = ["commit", "sha256", "md5", "checksum", "uuid", "revision", "etag", "image", "file", "build", "order"]
    signs = [' = "', ": ", "=", ' : "', " ", "='"]
    secret_shapes = [
        lambda: chars(hexes, 32, 64),
        lambda: chars(hexes, 40, 40).upper(),
        lambda: chars(letters, 24, 64),
        lambda: chars(letters + "+/", 40, 88) + "==",
        lambda: draw.choice(["AKIA", "ASIA"]) + chars(string.ascii_uppercase + string.digits, 16, 16),
        lambda: draw.choice(["ghp_", "sk_live_", "xoxb-", "glpat-"]) + chars(letters, 24, 36),
        lambda: chars(string.ascii_letters, 20, 40),
        lambda: chars(letters + "@!#$%&*?", 6, 20),
        lambda: word() + draw.choice(["", "@", "!", "#", "$"]) + chars(string.digits, 1, 4),
        lambda: " ".join(word() for _ in range(draw.randint(3, 6))),
    ]
    harmless_shapes = [
        lambda: chars(hexes, 32, 64),
        lambda: "-".join(chars(hexes, n, n) for n in (8, 4, 4, 4, 12)),
        lambda: f"{word()}-{word()}-{word()}.{draw.randint(1, 99)}.{draw.randint(0, 9)}",
        lambda: f"www.{word()}{word()}.com/{word()}/{draw.randint(1, 9999)}",
        lambda: f"{word()}{word()}{word()}{draw.randint(1, 999)}",
        lambda: chars(string.digits, 16, 20),
        lambda: f"20{draw.randint(10, 29)}-{draw.randint(10, 12)}-{draw.randint(10, 28)}T{draw.randint(10, 23)}.{draw.randint(10, 59)}.00",
    ]
    prose = [
        lambda: word() + word() + word() + word(),
        lambda: f"{word()}-{word()}-{word()}-{word()}",
        lambda: f"www.{word()}{word()}.com/{word()}/{word()}",
    ]
    rows = []
    for _ in range(each):
        for shape in prose:
            rows.append((shape(), f"{word()} {word()} ", word(), "src", 0.0))
        rows.append((word(), f"{word()} {draw.choice(secret_names)}: ", word(), draw.choice(["src", "docs"]), 0.0))
        for shape in secret_shapes:
            rows.append((shape(), f"{word()} {word()} {draw.choice(secret_names)}{draw.choice(signs)}", word(), "src", 1.0))
        for shape in harmless_shapes:
            named = draw.random() < 0.7
            before = draw.choice(harmless_names) + draw.choice(signs) if named else f"{word()} "
            rows.append((shape(), f"{word()} {before}", word(), draw.choice(["src", "docs"]), 0.0))
        filler = draw.choice(["x" * 24 + "1", "your-token-here-0000", "1234567890abcdef1234", "example-key-123456789"])
        rows.append((filler, f"{draw.choice(secret_names)}{draw.choice(signs)}", word(), draw.choice(["docs", "test"]), 0.0))
    columns = "candidate string, before string, after string, path string, label double"
    return spark.createDataFrame(rows, columns).coalesce(1)


def train_forest(findings: DataFrame, trees: int = 30, depth: int = 8) -> PipelineModel:
    """A random forest from labelled findings (candidate, before, after, path, label: 1 for a secret)."""
    forest = RandomForestClassifier(
        featuresCol="inputs", probabilityCol="chances", rawPredictionCol="votes", predictionCol="class",
        numTrees=trees, maxDepth=depth, seed=1,
    )
    return Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="inputs"), forest]).fit(with_features(findings))


def find_secrets(docs: DataFrame, findings: DataFrame | None = None, path: str = "source") -> DataFrame:
    """One row per candidate in ``docs`` (doc_id, text, and the column named by ``path``).

    A candidate is a run of at least 16 key characters, a value that is assigned to a secret word, as in
    ``password: value``, a password in an address or a command line, or a whole block with a private key. A value
    without quotes that is a plain word is prose. Returns ``place`` (the number of the word in the text, from 0, in which
    it begins), ``candidate``, ``chance`` from the forest and ``is_secret`` (0.5 or more; key blocks always are). The
    forest looks at length, changes between kinds of characters, how much dictionary words cover, the path, and the
    words around. It is trained from ``findings``, by default from ``starter_findings``.

    Null and empty texts have no candidates; a text with a secret twice, or a repeated row, gives a row for each.
    """
    model = train_forest(starter_findings(docs.sparkSession) if findings is None else findings)
    # One pass marks all candidates. Cut at the marks, a text gives each candidate between what is before and after it.
    marked = F.regexp_replace(F.translate("text", BEGIN + END, ""), F.lit(ANY), F.lit(MARKED))
    texts = docs.where(may_hold_secrets(F.col("text"))).select("doc_id", F.col(path).cast("string").alias("path"), marked.alias("marked"))
    begins = lambda word: F.length(word) - F.length(F.replace(word, F.lit(BEGIN), F.lit("")))
    places = F.flatten(F.transform(F.split("marked", r"\s+"), lambda word, place: F.array_repeat(place, begins(word))))
    pieces = F.transform(
        F.split("marked", BEGIN),
        lambda piece: F.struct(
            F.substring_index(piece, END, 1).alias("candidate"),
            F.left(F.substring_index(piece, END, -1), F.lit(CONTEXT)).alias("after"),
            F.translate(F.right(piece, F.lit(CONTEXT)), END, "").alias("before_next"),
        ),
    )
    rows = texts.select("doc_id", "path", places.alias("places"), pieces.alias("pieces"))
    found = rows.select("doc_id", "path", "pieces", F.posexplode("places").alias("number", "place")).select(
        "doc_id",
        "path",
        "place",
        F.get("pieces", F.col("number") + 1)["candidate"].alias("candidate"),
        F.regexp_extract(F.get("pieces", F.col("number"))["before_next"], rf"(?:\S+\s+){{0,{WORDS_BEFORE}}}\S*$", 0).alias("before"),
        F.regexp_extract(F.get("pieces", F.col("number") + 1)["after"], rf"^\S*\s*((?:\S+\s*){{0,{WORDS_AFTER}}})", 1).alias("after"),
    )
    chance = vector_to_array("chances")[1]
    chance = F.when(F.col("candidate").startswith("-----BEGIN"), 1.0).otherwise(chance)
    return model.transform(with_features(found)).select(
        "doc_id", "place", "candidate", chance.alias("chance"), (chance >= 0.5).alias("is_secret")
    )


def without_secrets(docs: DataFrame, findings: DataFrame | None = None, path: str = "source") -> DataFrame:
    """``docs`` with all columns, each secret in ``text`` replaced by "[secret]".

    Only rows with a candidate are shuffled. ``n_chars``, if there, counts the new text.
    """
    secrets = (
        find_secrets(docs, findings, path)
        .where("is_secret")
        .groupBy(F.col("doc_id").alias("found_in"))
        .agg(F.sort_array(F.collect_set("candidate"), asc=False).alias("secrets"))
    )
    suspect = may_hold_secrets(F.col("text"))
    rows = docs.where(suspect).select(F.struct("*").alias("row"))
    # A short password can be a part of other words, so assigned values are replaced where they are assigned.
    quoted = lambda secret: F.concat(F.lit(r"\Q"), F.replace(secret, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E"))
    assigned = lambda text, secret: F.regexp_replace(text, F.concat(F.lit(f"({NAMED}|{LOGIN})"), quoted(secret)), F.lit(f"$1{REPLACEMENT}"))
    named = F.aggregate("secrets", F.col("row.text"), assigned)
    runs = F.filter("secrets", lambda secret: secret.rlike(rf"^{CANDIDATE}$|\s"))
    clean = F.aggregate(runs, named, lambda text, secret: F.replace(text, secret, F.lit(REPLACEMENT)))
    changed = {"text": F.coalesce(clean, F.col("row.text"))}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.length(changed["text"]).cast(docs.schema["n_chars"].dataType)
    joined = rows.join(secrets, F.col("row.doc_id").eqNullSafe(F.col("found_in")), "left")
    columns = [changed.get(name, F.col("row")[name]).alias(name) for name in docs.columns]
    return docs.where(~suspect).union(joined.select(*columns))


def secret_findings_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every secret candidate in the documents, judged by the forest."""
    return find_secrets(spark.read.parquet(f"{folder}/documents.parquet"))
