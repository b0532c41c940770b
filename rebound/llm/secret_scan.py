"""Secrets in text: known shapes, and strings too random to be language.

Three patterns find assigned credentials, cloud access keys and long hexadecimal strings.  Beside
them, every long unbroken string goes through a battery of randomness tests for the encoding it
seems to have (hexadecimal, base 32, base 36 or base 64):

* chi-squared uniformity of the symbols over the encoding's alphabet,
* the number of runs above and below the middle of the alphabet,
* the serial correlation of neighbouring symbols.

A string that passes them may still be language that is merely too short to fail.  So each also
gets the probability that language of its length changes between small letters, capitals, digits
and signs as often, and a Benjamini-Hochberg threshold over all strings of the corpus bounds the
share of false finds.

All of it is column expressions: positions come from splitting a text at its matches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rebound.llm.storage import materialise, read_table

ASSIGN = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
SHORTEST_VALUE = 6
#: Strings long enough to test.
RANDOM = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}"
KINDS = ("assign", "access", "hex", "random")

#: Encodings by pattern, in the order they are tried, with their alphabets in code order.
ENCODINGS = (
    ("^[0-9a-f]+$", "0123456789abcdef"),
    ("^[0-9A-F]+$", "0123456789ABCDEF"),
    ("^[A-Z2-7]+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"),
    ("^[a-z2-7]+$", "abcdefghijklmnopqrstuvwxyz234567"),
    ("^[A-Z0-9]+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"),
    ("^[a-z0-9]+$", "abcdefghijklmnopqrstuvwxyz0123456789"),
    ("", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"),
)
#: How often neighbouring characters of words and identifiers differ in class, generously.
CLASS_CHANGES = 0.1
BATTERY_LEVEL = 0.001
FALSE_DISCOVERY_RATE = 0.001
#: Steps per power of ten in which probabilities are counted for the corpus-wide threshold.
STEPS = 10

SPAN = "struct<start:int,end:int,kind:int,step:int>"
REPLACEMENT = "[SECRET]"


def _let(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)`` with the value computed once."""
    return F.element_at(F.transform(F.array(value), then), 1)


def _upper_tail(z: Column) -> Column:
    """The normal distribution's upper tail, by a logistic approximation."""
    z = F.greatest(F.least(z, F.lit(10.0)), F.lit(-10.0))
    return 1 / (1 + F.exp(1.5976 * z + 0.070566 * z * z * z))


def _looks_random(value: Column, alphabet: str) -> Column:
    """Whether a string passes the three tests for an encoding's alphabet."""
    size, level = len(alphabet), BATTERY_LEVEL / 3

    def judge(x: Column) -> Column:
        n = F.size(x).cast("double")
        squares = F.aggregate(
            F.array_distinct(x), F.lit(0.0), lambda s, c: s + F.pow(F.size(F.filter(x, lambda y: y == c)).cast("double"), F.lit(2))
        )
        degrees = size - 1.0
        spread = F.pow((squares * size / n - n) / degrees, F.lit(1 / 3))
        uneven = (spread - (1 - 2 / (9 * degrees))) / (2 / (9 * degrees)) ** 0.5

        high = F.size(F.filter(x, lambda y: y > size / 2)).cast("double")
        low = n - high
        pairs = F.arrays_zip(F.slice(x, 1, F.size(x) - 1).alias("a"), F.slice(x, 2, F.size(x) - 1).alias("b"))
        runs = 1 + F.size(F.filter(pairs, lambda p: (p["a"] > size / 2) != (p["b"] > size / 2)))
        expected = 1 + 2 * high * low / n
        deviation = F.sqrt(F.greatest((expected - 1) * (expected - 2) / (n - 1), F.lit(1e-9)))

        middle, variance = (size + 1) / 2, (size * size - 1) / 12
        serial = F.aggregate(pairs, F.lit(0.0), lambda s, p: s + (p["a"] - middle) * (p["b"] - middle)) / variance / F.sqrt(n)
        return (
            (_upper_tail(uneven) >= level)
            & (_upper_tail(F.abs((runs - expected) / deviation)) * 2 >= level)
            & (_upper_tail(F.abs(serial)) * 2 >= level)
        )

    symbols = F.filter(F.split(F.translate(value, "-_", "+/"), ""), lambda c: c != "")
    return _let(F.transform(symbols, lambda c: F.position(c, F.lit(alphabet)).cast("double")), judge)


def passes_battery(value: Column) -> Column:
    """Whether a string looks random in the first encoding that fits it."""
    passes = F.lit(None).cast("boolean")
    for pattern, alphabet in reversed(ENCODINGS):
        passes = F.when(value.rlike(pattern), _looks_random(value, alphabet)).otherwise(passes)
    return passes


def _random_step(value: Column) -> Column:
    """How unlikely a random-looking string is in language, in steps; null if it fails the battery."""
    n = F.char_length(value).cast("double") - 1
    changes = F.char_length(F.regexp_replace(value, "[a-z]+|[A-Z]+|[0-9]+|[+/_-]+", "x")) - 1
    surprise = (changes - CLASS_CHANGES * n) / F.sqrt(CLASS_CHANGES * (1 - CLASS_CHANGES) * n)
    step = F.floor(-F.log10(_upper_tail(surprise)) * STEPS).cast("int")
    return F.when(surprise > 2, F.when(passes_battery(value), step))


def _spans(text: Column, pattern: str, kind: int, step: Callable[[Column], Column]) -> Column:
    """The leftmost non-overlapping matches for which ``step`` isn't null, and how many there were.

    Positions count code points; the end is exclusive.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = F.arrays_zip(found.alias("value"), F.split(text, pattern, -1).alias("gap"))
    none = F.array().cast(f"array<{SPAN}>")

    def add(done: Column, pair: Column) -> Column:
        start = done["at"] + F.char_length(pair["gap"])
        end = start + F.coalesce(F.char_length(pair["value"]), F.lit(0))

        def keep(judged: Column) -> Column:
            span = F.struct(start.alias("start"), end.alias("end"), F.lit(kind).alias("kind"), judged.alias("step"))
            return F.when(judged.isNull(), done["spans"]).otherwise(F.concat(done["spans"], F.array(span)))

        judged = F.when(pair["value"].isNotNull(), step(pair["value"]))
        return F.struct(end.alias("at"), _let(judged, keep).cast(f"array<{SPAN}>").alias("spans"))

    start = F.struct(F.lit(0).alias("at"), none.alias("spans"))
    spans = F.aggregate(pairs, start, add, lambda done: done["spans"])
    result = F.struct(spans.alias("spans"), F.size(found).alias("tested"))
    return F.when(text.rlike(pattern), result).otherwise(F.struct(none.alias("spans"), F.lit(0).alias("tested")))


def with_candidates(docs: DataFrame) -> DataFrame:
    """Add ``_base`` and ``_random``: the matches of the known shapes, and the random-looking strings."""
    text = F.coalesce("text", F.lit(""))
    value = lambda found: F.char_length(F.regexp_extract(found, ASSIGN, 2)) >= SHORTEST_VALUE
    found = docs.withColumns({
        "_assign": _spans(text, ASSIGN, 0, lambda v: F.when(value(v), F.lit(0))),
        "_access": _spans(text, ACCESS, 1, lambda v: F.lit(0)),
        "_hex": _spans(text, HEX, 2, lambda v: F.lit(0)),
        "_random": _spans(text, RANDOM, 3, _random_step),
    })
    base = F.concat("_assign.spans", "_access.spans", "_hex.spans")
    return found.withColumn("_base", F.sort_array(base)).drop("_assign", "_access", "_hex")


def random_threshold(found: DataFrame, rate: float = FALSE_DISCOVERY_RATE) -> int | None:
    """The step from which random-looking strings count as secrets, over the whole corpus.

    This is the Benjamini-Hochberg procedure on counts by step, of which there are a few hundred.
    """
    tested = found.agg(F.sum("_random.tested")).first()[0] or 0
    steps = found.select(F.explode("_random.spans").alias("s")).groupBy("s.step").count().collect()
    threshold, finds = None, 0
    for step, count in sorted(steps, reverse=True):
        finds += count
        if 10 ** (-step / STEPS) <= rate * finds / tested:
            threshold = step
    return threshold


def _all_spans(threshold: int | None) -> Column:
    """The base spans and the random strings beyond the threshold that touch none of them."""
    apart = lambda r: ~F.exists("_base", lambda b: (b["start"] < r["end"]) & (r["start"] < b["end"]))
    added = F.filter("_random.spans", lambda r: (r["step"] >= F.lit(threshold).cast("int")) & apart(r))
    return F.sort_array(F.concat("_base", added))


def _written(spans: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def _by_start(spans: Column) -> Column:
    """Spans in order of start, then kind."""
    ordered = F.transform(spans, lambda s: F.struct(s["start"], s["kind"], s["end"]))
    return F.sort_array(ordered)


def find_secrets(docs: DataFrame) -> DataFrame:
    """The secrets of every document.

    ``docs`` needs ``doc_id`` and ``text``; a null text is an empty one.  Returns one row per input
    row: ``doc_id``, the number of matches of each known shape (``n_assign``, ``n_access``,
    ``n_hex``), ``base_sha256``, the digest of those matches' spans, and ``spans`` with the
    random-looking strings added, as ``kind:start:end`` in code points.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    found = materialise(with_candidates(rows).drop("text"), "secret-candidates")
    count = lambda kind: F.size(F.filter("_base", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        count(0).alias("n_assign"),
        count(1).alias("n_access"),
        count(2).alias("n_hex"),
        F.sha2(_written(_by_start(F.col("_base"))), 256).alias("base_sha256"),
        _written(_by_start(_all_spans(random_threshold(found)))).alias("spans"),
    )


def redact_secrets(docs: DataFrame, replacement: str = REPLACEMENT) -> DataFrame:
    """The same documents with every secret replaced; a column ``n_chars`` is brought up to date.

    Texts without secrets, nulls included, stay as they are.
    """
    counted = materialise(with_candidates(docs.select("text")).select("_base", "_random"), "secret-candidates")
    found = with_candidates(docs).withColumn("_spans", _all_spans(random_threshold(counted)))

    merged = F.aggregate(
        "_spans",
        F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts")),
        lambda done, s: F.when(s["end"] <= done["at"], done).otherwise(
            F.struct(
                s["end"].alias("at"),
                F.when(
                    s["start"] >= done["at"],
                    F.concat(done["parts"], F.array(F.substring(F.col("text"), done["at"] + 1, s["start"] - done["at"]), F.lit(replacement))),
                ).otherwise(done["parts"]).alias("parts"),
            )
        ),
        lambda done: F.concat(F.array_join(done["parts"], ""), F.substring(F.col("text"), done["at"] + 1, F.char_length("text"))),
    )
    clean = found.withColumn("text", F.when(F.size("_spans") > 0, merged).otherwise(F.col("text")))
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        clean = clean.withColumn("n_chars", F.when(F.size("_spans") > 0, F.char_length("text")).otherwise(F.col("n_chars")).cast(kind))
    return clean.select(*docs.columns)


def corpus_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """The secrets of the whole corpus."""
    return find_secrets(read_table(spark, folder, "documents"))
