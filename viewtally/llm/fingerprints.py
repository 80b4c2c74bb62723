"""Document fingerprints as threshold-scaled sketches, also known as FracMinHash.

A sketch keeps every shingle hash that falls in the lowest ``1 / scale`` of the hash range. It
grows with its text, and whether a shingle is kept never depends on the surrounding text. So the
sketch of a union is the union of the sketches, and the sketch of an excerpt is a subset of the
sketch of its source document, regardless of their relative sizes.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewtally.llm.support.expressions import or_empty, plain_words, shingles

DEFAULT_SCALE = 8


def scaled_sketch(
    text: Column | str, scale: int = DEFAULT_SCALE, shingle_words: int = 5
) -> Column:
    """Compute a text's sketch as sorted, distinct hashes, ignoring case and punctuation."""
    hashes = shingles(plain_words(text), shingle_words, F.xxhash64)
    return F.sort_array(F.array_distinct(downsample_sketch(hashes, scale)))


def downsample_sketch(sketch: Column, scale: int) -> Column:
    """Downsample a sketch to a coarser ``scale`` without needing the original text."""
    if scale < 1:
        raise ValueError("scale must be at least 1")
    max_hash = -(2**63) + 2**64 // scale - 1
    return F.filter(sketch, lambda value: value <= max_hash)


def union_sketches(left: Column, right: Column) -> Column:
    """Return the sorted union of two sketches, representing the shingles of both texts."""
    return F.sort_array(F.array_union(left, right))


def containment(query: Column, reference: Column) -> Column:
    """Estimate the fraction of ``query`` shingles in ``reference``; null if ``query`` is empty."""
    return F.try_divide(F.size(F.array_intersect(query, reference)), F.size(query))


def add_fingerprints(
    docs: DataFrame,
    text: str = "text",
    name: str = "fingerprint",
    scale: int = DEFAULT_SCALE,
    shingle_words: int = 5,
) -> DataFrame:
    """Add a struct column ``name`` with the ``sketch`` and ``text_hash`` of the full text.

    Null text is treated as empty. Short texts often have an empty sketch and are then distinguished
    only by their hash. Identical texts have identical fingerprints. No shuffle is required.

    Sketch size grows with text length, and duplicate rows are preserved. Other columns, null or
    not, pass through; an existing ``name`` column is overwritten. Empty input yields no rows.
    """
    sketch = scaled_sketch(text, scale, shingle_words).alias("sketch")
    return docs.withColumn(
        name, F.struct(sketch, F.xxhash64(or_empty(text)).alias("text_hash"))
    )


def fingerprint_containment(query: Column, reference: Column) -> Column:
    """Estimate the containment of fingerprint ``query`` in ``reference``, from 0 to 1.

    A query with an empty sketch scores 1 against exact duplicates and 0 otherwise.
    """
    exact_match = (query["text_hash"] == reference["text_hash"]).cast("double")
    return F.coalesce(containment(query["sketch"], reference["sketch"]), exact_match)


def serialize_fingerprint(fingerprint: Column) -> Column:
    """Serialise the sketch as 16 hex digits per hash or, if empty, as ``=`` and the text hash."""

    def to_hex(value: Column) -> Column:
        return F.lpad(F.hex(value), 16, "0")

    sketch = fingerprint["sketch"]
    fallback = F.concat(F.lit("="), to_hex(fingerprint["text_hash"]))
    return F.when(F.size(sketch) == 0, fallback).otherwise(
        F.array_join(F.transform(sketch, to_hex), "")
    )


def merge_sketches(
    docs: DataFrame, key: str, fingerprint: str = "fingerprint"
) -> DataFrame:
    """Merge document sketches by ``key``, returning one row per key and distinct ``hash``.

    Uses rows rather than an array because a merged sketch grows with the size of its source.
    """
    return docs.select(
        key, F.explode(F.col(fingerprint)["sketch"]).alias("hash")
    ).distinct()
