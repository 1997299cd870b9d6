"""Document fingerprints that estimate how much of one text another contains.

A text's sketch holds the hash of each of its word shingles that lies below a fixed share
of all hash values. Whether a shingle is kept depends on the shingle alone, never on its
text, so a note and the book that quotes it keep the same shingles and can be compared.
A sketch grows with its text, and the sketch of joined texts is the union of their sketches
(``merged``), except for shingles across the seam.

A text whose shingles all lie above the threshold keeps its smallest hash, so that short
texts can be told apart too.

Defined cases: fewer words than a shingle make one shingle; NULL, empty and blank texts have
an empty sketch, which is like another empty one (1.0) and unlike all others (0.0); letter
case of A-Z does not matter; rows that repeat an id or a text get equal sketches.
"""

from __future__ import annotations

from itertools import islice

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
# Share of all hashes that a sketch keeps, as one in so many.
ONE_IN = 4
SHINGLES_AT_ONCE = 1 << 16


def text_sketch(text: bytes | None, one_in: int = ONE_IN) -> np.ndarray:
    """Sorted distinct hashes of the shingles of a UTF-8 text that lie below the threshold."""
    words = (text or b"").lower().split()
    width = min(SHINGLE_WORDS, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(width)), strict=False)) if words else iter(())
    digests = map(xxhash.xxh64_intdigest, shingles)
    kept, smallest = [], np.zeros(0, dtype=np.uint64)
    while len(block := np.fromiter(islice(digests, SHINGLES_AT_ONCE), dtype=np.uint64)):
        kept.append(block[block < np.uint64((1 << 64) // one_in)])
        smallest = np.append(smallest, block).min(keepdims=True)
    below = np.unique(np.concatenate(kept)) if kept else smallest
    return below if len(below) else smallest


def with_sketch(docs: DataFrame, text_col: str, sketch_col: str) -> DataFrame:
    """``docs`` with the sketch of a text column, an array of hashes, as a further column."""

    @F.pandas_udf("array<long>")
    def sketch(texts: pd.Series) -> pd.Series:
        return pd.Series([text_sketch(text).view(np.int64) for text in texts], dtype=object)

    return docs.withColumn(sketch_col, sketch(F.col(f"`{text_col}`").cast("binary")))


def merged(a: Column, b: Column, one_in: int = ONE_IN) -> Column:
    """The sketch of two texts together, for thresholds of one in two or fewer."""
    # seen as signed numbers, the kept hashes are those from 0 to the threshold
    both = F.array_union(a, b)
    below = F.array_sort(F.filter(both, lambda h: (h >= 0) & (h < (1 << 64) // one_in)))
    positive_first = F.array_sort(F.transform(both, lambda h: F.struct((h < 0).alias("high"), h.alias("h"))))
    return F.when(F.size(below) > 0, below).otherwise(F.slice(positive_first["h"], 1, 1))


def containment(a: Column, b: Column) -> Column:
    """Estimated share of the smaller text's shingles that the other text has too, from 0 to 1."""
    smaller = F.least(F.size(a), F.size(b))
    shared = F.size(F.array_intersect(a, b)) / smaller
    return F.when(F.greatest(F.size(a), F.size(b)) == 0, 1.0).when(smaller == 0, 0.0).otherwise(shared)


def sketch_text(sketch: Column) -> Column:
    """A sketch as hexadecimal text, 16 digits a hash."""
    return F.array_join(F.transform(sketch, lambda h: F.lpad(F.lower(F.hex(h)), 16, "0")), "")
