"""Document fingerprints: bottom-k sketches of word-shingle hashes.

A sketch holds the ``size`` smallest distinct hashes of a text's shingles.  Sketches of a text's
parts merge into the sketch of the whole, and two sketches estimate how alike two texts are, how
much of one is in the other, and how many distinct shingles a text has.

A shingle is a word with up to four words before it, so a text has as many shingles as words and
very short texts can still be compared.  A-Z is lower-cased; words are separated by ASCII white
space.  All functions are column expressions on arrays of hashes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
SKETCH_SIZE = 128
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def sketch(text: Column, size: int = SKETCH_SIZE, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The sketch of a text, in ascending order; a text without words, or null, has an empty one."""
    words = F.filter(F.split(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), r"[\x20\x09-\x0D]+"), lambda w: w != "")

    def shingles(found: Column) -> Column:
        window = lambda word, i: F.xxhash64(*[F.get(found, i - back) for back in range(shingle_words - 1, 0, -1)], word)
        return F.transform(found, window)

    hashes = F.element_at(F.transform(F.array(words), shingles), 1)
    return F.slice(F.sort_array(F.array_distinct(hashes)), 1, size)


def merge(left: Column, right: Column, size: int = SKETCH_SIZE) -> Column:
    """The sketch of two texts' shingles together."""
    return F.slice(F.sort_array(F.array_union(left, right)), 1, size)


def resemblance(left: Column, right: Column, size: int = SKETCH_SIZE) -> Column:
    """The estimated share of common shingles among all of both texts; 1 for two empty ones."""
    together = merge(left, right, size)
    common = F.size(F.array_intersect(together, F.array_intersect(left, right)))
    return F.when(left == right, F.lit(1.0)).otherwise(common / F.size(together))


def distinct_shingles(of: Column, size: int = SKETCH_SIZE) -> Column:
    """The estimated number of distinct shingles; exact below the sketch's size."""
    reached = (F.element_at(of, -1).cast("double") + 2.0**63) / 2.0**64
    return F.when(F.size(of) < size, F.size(of).cast("double")).otherwise((size - 1) / reached)


def containment(inner: Column, outer: Column, size: int = SKETCH_SIZE) -> Column:
    """The estimated share of the first text's shingles that the second has; 1 if it has none."""
    alike = resemblance(inner, outer, size)
    both = distinct_shingles(inner, size) + distinct_shingles(outer, size)
    share = F.least(F.lit(1.0), alike / (1 + alike) * both / distinct_shingles(inner, size))
    return F.when(F.size(inner) == 0, F.lit(1.0)).otherwise(share)


def encoded(of: Column) -> Column:
    """A sketch as text: its hashes' 8 bytes each, in base 64."""
    digits = F.array_join(F.transform(of, lambda h: F.lpad(F.hex(h), 16, "0")), "")
    return F.translate(F.base64(F.unhex(digits)), "\r\n", "")
