"""Bottom-k fingerprints of documents, built from SQL functions alone.

A fingerprint is the k smallest distinct hashes of a text's word shingles, in
order.  The fingerprint of a whole follows from those of its parts, and two
fingerprints give estimates of resemblance and containment.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SIZE = 128
SHINGLE_WORDS = 5
# Hashes spread evenly over the signed 64-bit range.
_RANGE = 2.0**64


def fingerprint(text: Column, size: int = SIZE, words: int = SHINGLE_WORDS) -> Column:
    """Fingerprint of a text as an array of longs.

    Words are runs of characters other than ASCII white space.  A text with
    fewer than ``words`` words counts as one shingle; without words, or null,
    it has an empty fingerprint.
    """
    split = F.filter(F.split(F.coalesce(text, F.lit("")), r"[\x20\t-\r]+"), lambda w: w != "")
    # transform() over a one-element array binds the words once for all shingles.
    hashes = F.transform(
        F.array(split),
        lambda w: F.when(
            F.size(w) > 0,
            F.transform(
                F.sequence(F.lit(1), F.greatest(F.size(w) - words + 1, F.lit(1))),
                lambda i: F.xxhash64(F.slice(w, i, words)),
            ),
        ).otherwise(F.array().cast("array<bigint>")),
    )[0]
    return F.slice(F.sort_array(F.array_distinct(hashes)), 1, size)


def merge(a: Column, b: Column, size: int = SIZE) -> Column:
    """Fingerprint of the union of two shingle sets, such as those of two parts of a text."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, size)


def distinct_shingles(a: Column, size: int = SIZE) -> Column:
    """Estimated number of distinct shingles; exact below ``size``."""
    share = (F.element_at(a, -1).cast("double") + _RANGE / 2) / _RANGE
    return F.when(F.size(a) < size, F.size(a).cast("double")).otherwise((size - 1) / share)


def resemblance(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated share of common shingles among all shingles of both texts (1 if neither has any)."""
    union = merge(a, b, size)
    common = F.size(F.array_intersect(F.array_intersect(union, a), b))
    return F.when(F.size(union) == 0, 1.0).otherwise(common / F.size(union))


def containment(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated share of the first text's shingles that the second has as well (1 if it has none)."""
    common = resemblance(a, b, size) * distinct_shingles(merge(a, b, size), size)
    return F.when(F.size(a) == 0, 1.0).otherwise(F.least(F.lit(1.0), common / distinct_shingles(a, size)))


def as_text(a: Column) -> Column:
    """A fingerprint as text: its hashes in hexadecimal, joined by commas."""
    return F.array_join(F.transform(a, F.hex), ",")
