"""Spelling variants of words, found through a variable-length gram index.

Words one edit apart share most of their grams, the short pieces at each of their positions.  Pieces
of one fixed length are either too common to tell words apart or too long to survive an edit, so a
dictionary chooses the length: a piece grows until few words have it.  One edit changes only the
pieces that cover its place.  If that is at most k pieces of a word, then of any k + 1 pieces one is
left as it was; each word is listed under its k + 1 rarest.  Two words one edit apart always meet in
a list (both rank the pieces they share alike), and an exact comparison decides.

A piece that an edit left alone fixes more than itself: the word is also the same from the piece to
the end that the edit isn't at.  Lists are kept by that longer text, which keeps them short.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rebound.llm.storage import materialise

CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Words of fewer letters or uses aren't grouped.
LEAST_LETTERS, LEAST_USES = 5, 3
#: A form must be used this many times as often as its variant.
LEAD = 2
#: Shortest and longest pieces.  A word of n letters and its two end marks has n + 1 pieces, of which
#: an edit changes LONGEST at most, so words of LONGEST letters always keep one.
SHORTEST, LONGEST = 2, 5
#: A piece in so few words isn't made longer.
RARE = 100
START, END = "\x02", "\x03"


def letter_runs(text: Column) -> Column:
    """The runs of Latin letters in a text, with A to Z in lower case; none for null."""
    lower = F.translate(F.coalesce(text, F.lit("")), CAPITALS, CAPITALS.lower())
    return F.filter(F.split(lower, "[^a-zÀ-ÿ]+"), lambda run: run != "")


def gram_dictionary(pieces: DataFrame) -> DataFrame:
    """For each longest ``piece``, the ``size`` that it is cut to and how many words have that cut (``common``)."""
    dictionary = pieces.groupBy("piece").agg(F.count("*").alias("common"))
    starts = [F.substring("piece", 1, n) for n in range(SHORTEST, LONGEST)]
    for n, _ in enumerate(starts, 1):
        dictionary = dictionary.withColumn(f"common{n}", F.sum("common").over(Window.partitionBy(*starts[:n])))
    size, common = F.char_length("piece"), F.col("common")
    for n in range(len(starts), 0, -1):
        enough = F.col(f"common{n}") <= RARE
        size, common = F.when(enough, F.least(F.lit(SHORTEST + n - 1), size)).otherwise(size), F.when(enough, F.col(f"common{n}")).otherwise(common)
    return dictionary.select("piece", size.alias("size"), common.alias("common"))


def index_entries(words: DataFrame) -> DataFrame:
    """``key``, and the ``word`` and its ``id`` and ``n``: the lists that each word is in."""
    marked = F.concat(F.lit(START), "word", F.lit(END))
    places = words.select("id", F.explode(F.sequence(F.lit(1), F.char_length("word") + 1)).alias("at"), marked.alias("marked"))
    pieces = places.select("id", "at", F.substring("marked", F.col("at"), F.lit(LONGEST)).alias("piece"))
    dictionary = materialise(gram_dictionary(pieces), "gram-dictionary")
    cut = pieces.join(dictionary, "piece").select("id", F.struct("common", F.substring("piece", F.lit(1), F.col("size")).alias("gram"), "at", "size").alias("gram"))
    grams = cut.groupBy("id").agg(F.collect_list("gram").alias("grams"))

    sizes = F.transform(F.array_sort(F.transform("grams", lambda g: F.struct(g["at"], g["size"]))), lambda g: g["size"])
    covering = lambda place: sum(
        (F.coalesce(F.get("sizes", place - 1 - back), F.lit(0)) > back).cast("int") for back in range(LONGEST)
    )
    affected = F.array_max(F.transform(F.sequence(F.lit(1), F.size("sizes")), covering))
    rarest = F.slice(F.array_sort("grams"), F.lit(1), affected + 1)
    listed = grams.withColumn("sizes", sizes).select("id", rarest.alias("grams")).join(words, "id").withColumn("marked", marked)
    before = lambda g: F.xxhash64(F.substring("marked", F.lit(1), g["at"] + g["size"] - 1))
    after = lambda g: F.xxhash64(F.substring("marked", g["at"], F.char_length("marked")))
    keys = F.array_distinct(F.concat(F.transform("grams", before), F.transform("grams", after)))
    return listed.select(F.explode(keys).alias("key"), "id", "word", "n")


def odd_letters(word: Column) -> Column:
    """A bit mask of the letters that a word has an odd number of times; an edit changes two at most."""
    bit = lambda letter: F.call_function("shiftleft", F.lit(1).cast("long"), F.ascii(letter) % 61)
    return F.aggregate(F.split(word, ""), F.lit(0).cast("long"), lambda mask, letter: mask.bitwiseXOR(bit(letter)))


def near_words(words: DataFrame) -> DataFrame:
    """``id``, ``other`` and ``other_n`` for all pairs of words one edit apart, both ways round."""
    sketched = index_entries(words).withColumns({"letters": F.char_length("word"), "odd": odd_letters(F.col("word"))})
    entries = materialise(sketched, "gram-index")
    a, b = entries.alias("a"), entries.alias("b")
    together = a.join(b, (F.col("a.key") == F.col("b.key")) & (F.col("a.id") < F.col("b.id")))
    alike = together.where(F.abs(F.col("a.letters") - F.col("b.letters")) <= 1).where(F.bit_count(F.col("a.odd").bitwiseXOR(F.col("b.odd"))) <= 2)
    near = alike.where(F.levenshtein("a.word", "b.word", 1) == 1)
    side = lambda one, other: F.struct(F.col(f"{one}.id").alias("id"), F.col(f"{other}.word").alias("other"), F.col(f"{other}.n").alias("other_n"))
    return near.select(F.explode(F.array(side("a", "b"), side("b", "a"))).alias("pair")).select("pair.*").distinct()


def follow(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the last of the forms that follow each other from a word.

    Every pass doubles the steps taken, and uses grow with every step, so a few passes do.
    """
    reached = materialise(forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moving")), "spelling-roots")
    while not reached.where("moving").isEmpty():
        further = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        reached = reached.join(further, "root", "left")
        reached = reached.select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moving"))
        reached = materialise(reached, "spelling-roots")
    return reached.drop("moving")


def spelling_variants(words: DataFrame) -> DataFrame:
    """Group the words of a corpus with their more frequent spellings.

    ``words`` has one row per use in its column ``word``; others are ignored, and so are nulls.  The
    result has one row per word with enough letters and uses: ``word``, its ``form``, ``root``, uses
    ``n``, ``n_near`` (words one inserted, deleted or replaced letter away) and ``form_n``.  The form is
    the near word used most, the first in code-point order among equals, or null if it isn't used at
    least twice as often.  The root is the last form of the chain, or the word itself.
    """
    counted = words.groupBy("word").agg(F.count("*").alias("n")).where((F.col("n") >= LEAST_USES) & (F.char_length("word") >= LEAST_LETTERS))
    counted = materialise(counted.withColumn("id", F.monotonically_increasing_id()), "counted-words")
    best = F.min(F.struct((-F.col("other_n")).alias("rank"), "other")).alias("best")
    near = near_words(counted).groupBy("id").agg(F.count("*").alias("n_near"), best)
    leads = -F.col("best.rank") >= LEAD * F.col("n")
    found = counted.join(near, "id", "left").select(
        "word",
        F.when(leads, F.col("best.other")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(leads, -F.col("best.rank")).alias("form_n"),
    )
    found = materialise(found, "spelling-forms")
    roots = follow(found.where("form is not null"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
