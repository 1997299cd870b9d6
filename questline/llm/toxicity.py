"""Toxicity scores from weak supervision.

Many weak voters look at a sample of documents. Lexicon voters each know the words
that stood out in the toxic texts of one slice of the labelled sample, pattern
voters the word beginnings that did, one voter knows a starter list of insults,
and the labels themselves vote where they exist. A generative label model
estimates how accurate every voter is and how strongly voters echo one another,
and turns their votes into the probability that a text is toxic. A linear
classifier over words and word beginnings is then trained on those probabilities
and scores every text whole.

The sample is bounded: ``SAMPLE_PER_LABEL`` toxic, clean and unlabelled documents
each, ``SAMPLE_CHARS`` characters in all.

Defined cases: a NULL or empty text scores as a text without any known word;
without labels of both kinds every document scores 0.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from questline.llm.labels import fold, labelled_sample
from questline.llm.logistic import fit_logistic, sigmoid
from questline.sources.tables import read_table

SAMPLE_PER_LABEL = 4000
SAMPLE_CHARS = 30_000_000
SLICES = 4
BEGINNINGS = (6, 8)
TERMS = 400
TOXIC = 0.3
FOLDS, HELD_OUT = 4, 2
UNLABELLED = -1

# Common insults in English, French, German and Spanish.
STARTER_LEXICON = """
idiot idiots moron morons stupid loser losers scum trash pathetic worthless disgusting clown dumb
imbécile crétin abruti connard ordure débile minable
trottel dummkopf arschloch abschaum versager widerlich
idiota estúpido imbécil basura escoria patético asqueroso
""".split()

_LETTERS = bytes(b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def terms(text: str | None) -> Counter[bytes]:
    """Lower-cased words of a text, and the beginnings of its longer words, with counts."""
    words = (text or "").lower().encode("utf-8", "replace").translate(_LETTERS).split()
    counts = Counter(words)
    for length in BEGINNINGS:
        counts.update([w[:length] + b"*" for w in words if len(w) > length])
    return counts


class TermTable:
    """Terms of a sample of texts, as arrays with one entry for each text and distinct term."""

    def __init__(self, texts: list[str]):
        number: dict[bytes, int] = {}
        of_text = []
        for text in texts:
            counts = terms(text)
            of_text.append(np.array([[number.setdefault(t, len(number)), n] for t, n in counts.items()], dtype=np.int32).reshape(-1, 2))
        self.size = len(texts)
        self.names = list(number)
        self.row = np.repeat(np.arange(self.size), [len(t) for t in of_text])
        self.term, self.count = np.vstack(of_text).T
        self.is_beginning = np.array([t.endswith(b"*") for t in self.names])

    def texts_with(self, weight: np.ndarray) -> np.ndarray:
        """For each term, the summed weight of the texts that have it."""
        return np.bincount(self.term, weight[self.row], len(self.names))

    def hits(self, lexicon: np.ndarray) -> np.ndarray:
        """For each text, how many of its words are in the lexicon (a flag for each term)."""
        return np.bincount(self.row, self.count * lexicon[self.term], self.size)

    def telling(self, toxic: np.ndarray, clean: np.ndarray, limit: int, min_texts: int = 3, ratio: float = 8.0) -> np.ndarray:
        """Terms in at least ``ratio`` times the share of toxic texts as of clean ones, the clearest first."""
        seen, other = self.texts_with(toxic), self.texts_with(clean)
        lift = (seen + 0.5) / max(1.0, toxic.sum()) / ((other + 0.5) / max(1.0, clean.sum()))
        clarity = np.where((seen >= min_texts) & (lift >= ratio), seen * np.log(lift), 0.0)
        order = np.argsort(-clarity, kind="stable")[:limit]
        return order[clarity[order] > 0]


def cast_votes(table: TermTable, label: np.ndarray) -> np.ndarray:
    """(texts x voters) votes: 1 toxic, -1 clean, 0 no opinion; the last voter is the label."""
    starters = {w.encode() for w in STARTER_LEXICON}
    lexicons = [np.array([t in starters for t in table.names])]
    part = np.arange(table.size) % SLICES
    for i in range(SLICES):
        found = np.zeros(len(table.names), dtype=bool)
        found[table.telling((label == 1) & (part == i), (label == 0) & (part == i), TERMS)] = True
        lexicons += [found & ~table.is_beginning, found & table.is_beginning]
    hits = [table.hits(lexicon) for lexicon in lexicons]
    return np.column_stack([np.minimum(h, 2) - 1 for h in hits] + [np.select([label == 1, label == 0], [1, -1], 0)])


def label_probabilities(votes: np.ndarray, rounds: int = 20) -> np.ndarray:
    """Probability that each text is toxic, from a generative model of its votes.

    Expectation maximisation over each voter's chance of every vote given the true
    label; the last column holds the labels and anchors the estimates. Voters whose
    votes stay correlated once the label is known share their say, so an echo does
    not count as independent evidence.
    """
    anchor = votes[:, -1]
    truth = np.where(anchor != 0, anchor > 0, votes.mean(axis=1) > 0).astype(float)
    for _ in range(rounds):
        truth = np.where(anchor != 0, anchor > 0, truth)
        sides = (truth, 1 - truth)
        say, residual = np.zeros((2, *votes.shape))
        for cast in (-1, 0, 1):
            hit = votes == cast
            toxic, clean = ((side @ hit + 1) / (side.sum() + 3) for side in sides)
            say += hit * (np.log(toxic) - np.log(clean))
            residual += cast * (hit - np.where(truth[:, None] > 0.5, toxic, clean))
        spread = np.sqrt((residual**2).mean(axis=0)) + 1e-9
        echo = np.abs(residual.T @ residual) / len(votes) / np.outer(spread, spread)
        echo[-1, :] = echo[:, -1] = 0.0  # the labels are judgements of their own
        np.fill_diagonal(echo, 1.0)
        prior = np.clip(truth.mean(), 0.01, 0.99)
        truth = sigmoid(np.log(prior / (1 - prior)) + (say / echo.sum(axis=0)).sum(axis=1))
    return truth


@dataclass(frozen=True)
class TermClassifier:
    """Linear classifier over known terms; the last two weights are for their density and a constant."""

    weights: dict[bytes, float]
    density: float
    constant: float

    def score(self, text: str | None) -> float:
        found = terms(text)
        known = [(self.weights[t], found[t]) for t in self.weights.keys() & found.keys()]
        total = sum(weight * min(n, 3) / 3 for weight, n in known)
        density = np.log1p(100 * sum(n for _, n in known) / max(1, found.total()))
        return float(sigmoid(total + self.density * density + self.constant))


def fit_classifier(texts: list[str], label: np.ndarray) -> TermClassifier | None:
    """Fit voters, label model and classifier; ``label`` is 1, 0 or ``UNLABELLED``."""
    if not {0, 1} <= set(label.tolist()):
        return None
    table = TermTable(texts)
    truth = label_probabilities(cast_votes(table, label))
    known = table.telling(truth > 0.5, truth <= 0.5, TERMS, ratio=4.0)
    column = np.full(len(table.names), -1)
    column[known] = np.arange(len(known))
    inside = column[table.term] >= 0
    x = np.ones((table.size, len(known) + 2))
    x[:, :-2] = 0.0
    x[table.row[inside], column[table.term[inside]]] = np.minimum(table.count[inside], 3) / 3
    x[:, -2] = np.log1p(100 * table.hits(column >= 0) / np.maximum(1, table.hits(column >= -1)))
    fitted = fit_logistic(x, truth, np.ones(len(x)), ridge=3e-5, steps=12)
    names = [table.names[i] for i in known]
    return TermClassifier(dict(zip(names, fitted[:-2].tolist(), strict=True)), float(fitted[-2]), float(fitted[-1]))


def score_documents(docs: DataFrame, marks: DataFrame, id_col: str = "doc_id", text_col: str = "text", score: str = "score") -> DataFrame:
    """``docs`` with a toxicity score from 0 to 1.

    ``marks`` holds ``id`` and ``toxic`` (1, 0, or -1 where unknown) of the documents to learn from.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    sample = labelled_sample(texts, marks, "toxic", SAMPLE_PER_LABEL, SAMPLE_CHARS)
    model = fit_classifier(sample["text"].tolist(), sample["toxic"].to_numpy(dtype=int))
    if model is None:
        return docs.withColumn(score, F.lit(0.0))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def toxicity(texts: pd.Series) -> pd.Series:
        return pd.Series([shared.value.score(t) for t in texts], dtype="float64")

    return docs.withColumn(score, toxicity(F.col(text_col)))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document; one fold of four is held out of the fit."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    held_out = fold(F.col("doc_id"), FOLDS) == HELD_OUT
    marks = (
        docs.filter(~held_out)
        .select("doc_id")
        .join(labels.select("doc_id", "toxic"), "doc_id", "left")
        .select(F.col("doc_id").alias("id"), F.coalesce("toxic", F.lit(UNLABELLED)).alias("toxic"))
    )
    scored = score_documents(docs.select("doc_id", "text"), marks)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted"))
