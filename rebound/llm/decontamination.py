"""Benchmark questions in a corpus, also with their numbers, names and units changed.

Numbers, names and units become typed placeholders, so a question and its re-parameterised copies
read the same.  Windows of five such words are looked up in a hash table of the benchmark's windows.
A document that has at least 0.8 of a question's windows is a candidate; it counts as a match if each
value of the question stands for one value of the document throughout.

The same table holds the windows of the words themselves, in lower case.  A document that has at
least 0.8 of those holds the question as it is, also where capitals or numbers leave too few literal
words for a template; with more than 0.8 it does so whatever its values stand for.  In scripts written without spaces every character counts as a word.

The benchmark is processed in blocks of a fixed size, each of which every document is compared with.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rebound.llm.storage import read_table

WINDOW = 5
SHARE = 0.8
#: Words per block of questions, which bounds what is sent to the executors.
BLOCK_WORDS = 2_000_000

NUMBER = re.compile(r"[+-]?[$€£]?\d[\d.,:/]*(?:%|[a-z]{1,3})?")
UNITS = frozenset(
    "mm cm m km in ft yd mile miles mg g kg t lb lbs oz ml cl l litre litres liter liters s sec second seconds min minute "
    "minutes h hour hours day days week weeks month months year years percent degree degrees euro euros dollar dollars "
    "cent cents pound pounds metre metres meter meters mph kmh watt watts volt volts".split()
)
#: Letters of scripts that put no spaces between words: Thai to Burmese, Khmer, kana and Chinese characters.
LETTERS = "\u0e00-\u0fff\u1000-\u109f\u1780-\u17ff\u3005-\u3007\u3041-\u30fa\u30fc-\u30ff\u31f0-\u31ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff"
UNSPACED = re.compile(f"[{LETTERS}]")
WORDS = re.compile(f"[{LETTERS}]|[^\\s{LETTERS}\u3001-\u3003\u3008-\u301f\u30fb\uff01-\uff0f\uff1a-\uff20\uff3b-\uff40\uff5b-\uff65]+")
EDGES = ".,;:!?\"'()[]{}«»“”‘’"
#: Flags in the lowest bits of a word's code, and the codes of the placeholders.
CAPITAL, ENDS, NUMERIC, UNIT = 1, 2, 4, 8
NUMBER_CODE, NAME_CODE, UNIT_CODE = (np.uint64(x << 4) for x in (1, 2, 3))
FACTORS = np.array([pow(0x9E3779B97F4A7C15, i, 1 << 64) for i in range(WINDOW)], dtype=np.uint64)
TABLE_BITS = 22


def split_words(text: str) -> list[str]:
    """Words between spaces, and single characters of scripts without them."""
    return text.split() if text.isascii() or not UNSPACED.search(text) else WORDS.findall(text)


class _Codes(dict):
    """A word's code: a hash of it in lower case without punctuation, and what it may stand for."""

    def __missing__(self, word: str) -> int:
        bare = word.strip(EDGES)
        low = bare.lower()
        code = xxhash.xxh3_64_intdigest(low.encode("utf-8", "surrogatepass")) & ~15
        code |= CAPITAL * bare[:1].isupper() | ENDS * bool(re.search(r"[.!?:]\W*$", word))
        code |= NUMERIC * bool(NUMBER.fullmatch(low)) | UNIT * (low in UNITS)
        if len(self) < 500_000:
            self[word] = code
        return code


def canonical(codes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Replace numbers, names and units; a name is a capitalised word that starts no sentence."""
    flags = codes & np.uint64(15)
    after = np.roll(flags, 1)
    after[starts] = ENDS
    out = codes & ~np.uint64(15)
    numeric = (flags & NUMERIC) > 0
    out[((flags & CAPITAL) > 0) & ((after & ENDS) == 0)] = NAME_CODE
    out[((flags & UNIT) > 0) & ((after & NUMERIC) > 0)] = UNIT_CODE
    out[numeric] = NUMBER_CODE
    return out


def window_hashes(words: np.ndarray, size: int = WINDOW) -> np.ndarray:
    """A hash of each window, named by its first word."""
    count = max(0, len(words) - size + 1)
    total = sum(words[i : i + count] * FACTORS[i] for i in range(size))
    return (total ^ (total >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)


def is_slot(words: np.ndarray) -> np.ndarray:
    return words <= UNIT_CODE


def densest(hits: list[tuple[int, int]], width: int) -> list[tuple[int, int]]:
    """The hits in the stretch of ``width`` words of a document that holds most of a question."""
    hits = sorted(hits, key=lambda hit: hit[1])
    inside, first, best = Counter(), 0, (0, 0, 0)
    for last, (of, at) in enumerate(hits):
        inside[of] += 1
        while hits[first][1] <= at - width:
            inside[hits[first][0]] -= 1
            if not inside[hits[first][0]]:
                del inside[hits[first][0]]
            first += 1
        best = max(best, (len(inside), -first, last + 1))
    return hits[-best[1] : best[2]]


class _Table:
    """Places in questions by window hash."""

    def __init__(self):
        self.places, self.maybe = defaultdict(list), np.zeros(1 << TABLE_BITS, dtype=bool)

    def add(self, key: int, item: int, of: int) -> None:
        self.places[key].append((item, of))
        self.maybe[key >> (64 - TABLE_BITS)] = True

    def find(self, hashes: np.ndarray, starts: np.ndarray, size: int) -> Iterator[tuple[int, int, int, int]]:
        """Text, question, place in the question and place in the text of every hit."""
        at = np.flatnonzero(self.maybe[hashes >> np.uint64(64 - TABLE_BITS)])
        texts = np.searchsorted(starts, at, "right") - 1
        for place, key, k in zip(at.tolist(), hashes[at].tolist(), texts.tolist()):
            if place + size <= starts[k + 1]:
                for item, of in self.places.get(key, ()):
                    yield k, item, of, place - int(starts[k])


class QuestionIndex:
    """The benchmark's windows by hash.

    Template windows with fewer than two literal words tell nothing and aren't counted.  A question
    shorter than a window matches where all its words follow each other; one of a single word, or of
    fewer characters than a window in a script without spaces, is found in documents that consist of
    it alone, since elsewhere it is mere vocabulary.
    """

    def __init__(self, questions: list[tuple[int, str]]):
        self.codes, self.windows, self.alone = _Codes(), _Table(), defaultdict(list)
        self.short: dict[int, _Table] = defaultdict(_Table)
        self.names = [name for name, _ in questions]
        self.words, self.literal, self.unspaced = {}, {}, set()
        for item, (_, text) in enumerate(questions):
            words = split_words(text)
            if not words:
                continue
            codes = np.array([self.codes[w] for w in words], dtype=np.uint64)
            plain, exact = canonical(codes, np.array([0])), codes & ~np.uint64(15)
            if len(words) < WINDOW:
                self.alone[plain.tobytes()].append(item)
                if len(text.split()) > 1:
                    self.short[len(words)].add(int(window_hashes(exact, len(words))[0]), item, 0)
                continue
            literal = np.convolve(~is_slot(plain), np.ones(WINDOW, int), "valid") >= 2
            self.words[item], self.literal[item] = (words, plain), literal
            if any(UNSPACED.match(w) for w in words):
                self.unspaced.add(item)
            inside = plain.copy()  # within a sentence its first word would pass for a name
            inside[0] = NAME_CODE if codes[0] & np.uint64(CAPITAL) else plain[0]
            hashes, typed = window_hashes(exact).tolist(), window_hashes(plain).tolist()
            for at, key in enumerate(hashes):
                self.windows.add(key, item, at)
                if literal[at] and typed[at] != key:
                    self.windows.add(typed[at], item, at)
            if literal[0] and inside[0] != plain[0]:
                self.windows.add(int(window_hashes(inside[:WINDOW])[0]), item, 0)

    def _consistent(self, item: int, hits: list[tuple[int, int]], words: list[str]) -> int | None:
        """How many values changed, or None if one value of the question stands for several."""
        asked, plain = self.words[item]
        shift = Counter(at - of for of, at in hits).most_common(1)[0][0]
        places = {of + i for of, at in hits if at - of == shift for i in range(WINDOW) if is_slot(plain[of + i])}
        values: dict[tuple[int, str], str] = {}
        for place in places:
            there = words[place + shift].strip(EDGES).lower()
            if values.setdefault((int(plain[place]), asked[place].strip(EDGES).lower()), there) != there:
                return None
        return sum(old != new for (_, old), new in values.items())

    def _changed(self, item: int, hits: list[tuple[int, int]], words: list[str]) -> int:
        """How many values of the question read differently somewhere in a copy with these hits."""
        asked, plain = self.words[item]
        found: dict[int, int] = {}
        for of, at in hits:
            found.setdefault(of, at - of)
        shift, changed = found[min(found)], set()
        for place in range(len(asked)):
            shift = found.get(place, shift)
            value = asked[place].strip(EDGES).lower()
            there = words[place + shift].strip(EDGES).lower() if 0 <= place + shift < len(words) else None
            if is_slot(plain[place]) and there != value:
                changed.add((int(plain[place]), value))
        return len(changed)

    def _match(self, item: int, exact: list[tuple[int, int]], typed: list[tuple[int, int]], words: list[str]) -> dict | None:
        """The match of a question with a text, from the hits of its own and of its template's windows."""
        literal = self.literal[item]
        hits = [hit for hit in exact + typed if literal[hit[0]]]
        if item in self.unspaced:  # single characters recur all over a long text
            width = 2 * len(self.words[item][0])
            exact, hits = densest(exact, width), densest(hits, width)
        share = len({of for of, _ in hits}) / max(1, int(literal.sum()))
        if share >= SHARE and (changed := self._consistent(item, hits, words)) is not None:
            return {"item_id": self.names[item], "share": share, "changed": changed}
        same = len({of for of, _ in exact}) / len(literal)
        if same > SHARE or same == SHARE and share < SHARE:  # at the limit, contradicting values decide
            return {"item_id": self.names[item], "share": same, "changed": self._changed(item, exact, words)}
        return None

    def matches(self, texts: list[str | None]) -> list[list[dict]]:
        """For each text, the questions it holds."""
        split = [split_words(t or "") for t in texts]
        starts = np.concatenate([[0], np.cumsum([len(w) for w in split])]).astype(np.int64)
        codes = np.fromiter((self.codes[w] for words in split for w in words), dtype=np.uint64, count=int(starts[-1]))
        plain, exact = canonical(codes, starts[:-1][starts[:-1] < starts[-1]]), codes & ~np.uint64(15)
        found: list[dict[int, dict]] = [{} for _ in texts]
        for size, table in self.short.items():
            for k, item, _, _ in table.find(window_hashes(exact, size), starts, size):
                found[k][self.names[item]] = {"item_id": self.names[item], "share": 1.0, "changed": 0}
        if self.alone:
            for k, words in enumerate(split):
                if 0 < len(words) < WINDOW:
                    for item in self.alone.get(plain[starts[k] : starts[k + 1]].tobytes(), ()):
                        found[k][self.names[item]] = {"item_id": self.names[item], "share": 1.0, "changed": 0}
        hashes, typed = window_hashes(exact), window_hashes(plain)
        hits = defaultdict(lambda: ([], []))
        for k, item, of, at in self.windows.find(hashes, starts, WINDOW):
            hits[k, item][0].append((of, at))
        typed[typed == hashes] = 0  # looked up already
        for k, item, of, at in self.windows.find(typed, starts, WINDOW):
            hits[k, item][1].append((of, at))
        for (k, item), (same, alike) in hits.items():
            if match := self._match(item, same, alike, split[k]):
                found[k].setdefault(match["item_id"], match)
        return [list(items.values()) for items in found]


MATCHES = "array<struct<item_id:long,share:double,changed:int>>"
TEXTS_PER_STEP = 500


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple[int, str]]]:
    """The benchmark in blocks of at most ``BLOCK_WORDS`` words, or of one longer question."""
    block, size = [], 0
    rows = benchmark.where("item_id is not null and text is not null").select(F.col("item_id").cast("long"), "text")
    for item, text in rows.distinct().orderBy("item_id", "text").toLocalIterator():
        words = len(split_words(text))
        if block and size + words > BLOCK_WORDS:
            yield block
            block, size = [], 0
        block.append((item, text))
        size += words
    if block:
        yield block


def _lookup(spark: SparkSession, block: list[tuple[int, str]]):
    shared = spark.sparkContext.broadcast(block)

    @F.pandas_udf(MATCHES)
    def look_up(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        index = QuestionIndex(shared.value)
        for texts in batches:
            texts = list(texts)
            steps = range(0, len(texts), TEXTS_PER_STEP)
            yield pd.Series([m for s in steps for m in index.matches(texts[s : s + TEXTS_PER_STEP])], dtype=object)

    return look_up


def questions_in(docs: DataFrame, benchmark: DataFrame) -> Column:
    """The questions that a row's ``text`` holds, as an array column."""
    found = [_lookup(docs.sparkSession, block)(F.col("text")) for block in _blocks(benchmark)]
    return F.concat(*found) if found else F.array().cast(MATCHES)


def find_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Every document and benchmark question in it.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` needs ``item_id`` and ``text``; nulls match
    nothing.  Returns ``doc_id``, ``item_id``, ``share`` (of the question's windows found) and
    ``changed`` (how many of its values differ).
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), questions_in(docs, benchmark).alias("found"))
    return rows.select("doc_id", F.inline("found"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark question, with all their columns."""
    found = docs.withColumn("_questions", questions_in(docs, benchmark))
    return found.where(F.size("_questions") == 0).drop("_questions")


def corpus_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark questions in the whole corpus."""
    return find_contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
