"""Language identification by prediction by partial matching (PPM).

Each language gets a tree of byte contexts of up to ``ORDER`` bytes, with counts of
the byte that follows. A byte costs the bits that a PPM coder would spend on it:
its share in the longest known context, or an escape and then its cost in the
next shorter one (escape method C: a context's distinct followers count as often
as an escape). Counts stay frozen while scoring, so a byte's cost depends on the
bytes just before it alone and a text's code length is the sum over its distinct
grams. The language with the shortest code wins.

The trees are built from a bounded sample (``SAMPLE_PER_LANGUAGE`` documents of
each language, ``SAMPLE_CHARS`` characters in all); every text is scored whole.
ASCII letters are lower-cased and other ASCII characters count as white space.

Defined cases: a text that is NULL or has no letter is ``und`` with score 0, as is
every text if nothing could be learned; equal code lengths go to the language
first by name.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from questline.llm.labels import fold, labelled_sample
from questline.sources.tables import read_table

ORDER = 3
SAMPLE_PER_LANGUAGE = 1500
SAMPLE_CHARS = 12_000_000
UNDETERMINED = "und"
FOLDS, HELD_OUT = 3, 1

_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def grams(text: bytes, order: int) -> np.ndarray:
    """Each byte of the normalised text with the ``order`` bytes before it, as one number."""
    plain = b" " * order + b" ".join(text.translate(_LETTERS).split()) + b" "
    codes = np.frombuffer(plain, dtype=np.uint8).astype(np.uint64)
    out = np.zeros(len(codes) - order, dtype=np.uint64)
    for i in range(order + 1):
        out = (out << np.uint64(8)) | codes[i : i + len(out)]
    return out


def _find(table: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of ``wanted`` in the sorted ``table``, and which of them are really there."""
    at = np.minimum(np.searchsorted(table, wanted), len(table) - 1)
    return at, table[at] == wanted


@dataclass(frozen=True)
class ContextLevel:
    """Costs in bits, one column per language, of grams whose context has a given length."""

    grams: np.ndarray
    cost: np.ndarray
    contexts: np.ndarray
    escape: np.ndarray


class ContextTrees:
    """Frozen context trees of several languages."""

    def __init__(self, texts: dict[str, list[bytes]], order: int = ORDER):
        self.languages = sorted(texts)
        self.order = order
        self.levels: list[ContextLevel] = []
        for length in range(order + 1):
            self.levels.append(self._level([texts[lang] for lang in self.languages], length))

    def _level(self, texts: list[list[bytes]], length: int) -> ContextLevel:
        counted = [np.unique(np.concatenate([grams(t, length) for t in own]), return_counts=True) for own in texts]
        everything = [np.arange(256, dtype=np.uint64)] if length == 0 else []
        known = np.unique(np.concatenate([codes for codes, _ in counted] + everything))
        count = np.zeros((len(known), len(texts)))
        for column, (codes, n) in enumerate(counted):
            count[np.searchsorted(known, codes), column] = n
        contexts, owner = np.unique(known >> np.uint64(8), return_inverse=True)
        total, distinct = np.zeros((2, len(contexts), len(texts)))
        np.add.at(total, owner, count)
        np.add.at(distinct, owner, count > 0)
        with np.errstate(divide="ignore", invalid="ignore"):
            escape = np.where(total > 0, -np.log2(distinct / (total + distinct)), 0.0)
            seen = -np.log2(count / (total + distinct)[owner])
        shorter = self.cost(known & np.uint64((1 << (8 * length)) - 1), length - 1) if length else 8.0
        return ContextLevel(known, np.where(count > 0, seen, escape[owner] + shorter), contexts, escape)

    def cost(self, codes: np.ndarray, order: int) -> np.ndarray:
        """Bits that each gram's last byte costs in each language."""
        bits = np.zeros((len(codes), len(self.languages)))
        open_rows = np.arange(len(codes))
        for length in range(order, -1, -1):
            level = self.levels[length]
            codes = codes & np.uint64((1 << (8 * (length + 1))) - 1)
            at, there = _find(level.grams, codes)
            bits[open_rows[there]] += level.cost[at[there]]
            open_rows, codes = open_rows[~there], codes[~there]
            if not len(open_rows):
                break
            at, there = _find(level.contexts, codes >> np.uint64(8))
            bits[open_rows[there]] += level.escape[at[there]]
        return bits

    def code_lengths(self, text: bytes) -> np.ndarray:
        """Bits that a PPM coder would need for the whole text, per language."""
        codes, n = np.unique(grams(text, self.order), return_counts=True)
        return n @ self.cost(codes, self.order)

    def predict(self, text: bytes) -> tuple[str, float]:
        """The likeliest language and its probability if all are equally common."""
        bits = self.code_lengths(text)
        best = int(bits.argmin())
        return self.languages[best], float(1 / np.exp2(np.maximum(bits[best] - bits, -1000.0)).sum())


def identify_language(docs: DataFrame, marks: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``; ``marks`` holds ``id`` and ``lang`` of the documents to learn from."""
    known = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    sample = labelled_sample(known, marks, "lang", SAMPLE_PER_LANGUAGE, SAMPLE_CHARS)
    texts = {lang: [t.encode() for t in own] for lang, own in sample.groupby("lang")["text"]}
    if not texts:
        return docs.withColumns({"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)})
    shared = docs.sparkSession.sparkContext.broadcast(ContextTrees(texts))

    @F.pandas_udf("lang string, score double")
    def predict(column: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([shared.value.predict(t or b"") for t in column], columns=["lang", "score"])

    guess = predict(F.col(text_col).cast("binary"))
    readable = F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False))
    return docs.withColumn("guess_", guess).select(
        *[c for c in docs.columns if c not in ("lang_pred", "score")],
        F.when(readable, F.col("guess_.lang")).otherwise(UNDETERMINED).alias("lang_pred"),
        F.when(readable, F.col("guess_.score")).otherwise(0.0).alias("score"),
    )


def document_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document; one fold of three is held out of the fit."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = fold(F.col("doc_id"), FOLDS) == HELD_OUT
    marks = docs.filter(~held_out).select(F.col("doc_id").alias("id"), "lang")
    predicted = identify_language(docs.select("doc_id", "text"), marks)
    return predicted.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
