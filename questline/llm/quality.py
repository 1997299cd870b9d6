"""Document quality from a linear-chain conditional random field over lines.

Every line of a text is good or bad. The field scores a line by its own shape and
that of its neighbours (letters, digits, symbols, capitals, repeated words,
length) and by the label of the line before. Forward-backward recursion gives
each line's probability of being good given the whole text, and the average of
these, weighted by line length, is the document's evidence. A logistic curve
fitted on the same labelled documents turns evidence into a score.

Labels are given per document; a line takes the label of its document for
training, so a stock line that opens good and bad documents alike ends up
undecided. The fit reads a bounded sample (``SAMPLE_PER_LABEL`` documents of each
label, ``SAMPLE_CHARS`` of text); scoring reads every text whole.

Defined cases: a NULL or empty text is one empty line; without labels of both
kinds every document scores 0.5.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from io import BytesIO
from itertools import islice
from math import exp, log

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from questline.llm.labels import fold, labelled_sample
from questline.llm.logistic import fit_logistic, sigmoid
from questline.sources.tables import read_table

SAMPLE_PER_LABEL = 3000
SAMPLE_CHARS = 30_000_000
TRAINING_STEPS = 200
TRAINING_LINES = 64
LINES_AT_ONCE = 4096
RIDGE = 1e-4
GOOD = 0.5
FOLDS, HELD_OUT = 3, 1

_ASCII_LETTERS = bytes(range(65, 91)) + bytes(range(97, 123))
_UPPER = bytes(range(65, 91))
_DIGITS = b"0123456789"
_SPACE = b" \t\r\x0b\x0c"
_PLAIN = b".,;:'\"?!-()"
_SYMBOL_RUN = re.compile(rb"[^\w\s\x80-\xff.]{2,}")


def line_shape(line: bytes) -> list[float]:
    """Features of one line on its own, each from 0 to 1."""
    size = len(line)
    if not size:
        return [1.0] + [0.0] * 12
    words = line.split()
    n = max(1, len(words))
    letters = size - len(line.translate(None, _ASCII_LETTERS))
    upper = size - len(line.translate(None, _UPPER))
    digits = size - len(line.translate(None, _DIGITS))
    spaces = size - len(line.translate(None, _SPACE))
    plain = size - len(line.translate(None, _PLAIN))
    wide = size - len(line.decode("utf-8", "replace"))
    symbols = max(0, size - letters - digits - spaces - plain - 2 * wide)
    repeated = 1 - len(set(words)) / n
    return [
        0.0,
        min(1.0, upper / max(1, letters)),
        min(1.0, 4 * digits / size),
        min(1.0, 4 * symbols / size),
        min(1.0, 4 * plain / size),
        min(1.0, len(_SYMBOL_RUN.findall(line)) / n),
        repeated,
        float(repeated > 0.5 and n > 4),
        float(n <= 3),
        float(n >= 12),
        min(1.0, (size - spaces) / n / 20),
        float(line.rstrip()[-1:] in (b".", b"!", b"?", b":")),
        min(1.0, sum(map(bytes.isalnum, words)) / n),
    ]


def line_blocks(text: bytes | None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(lines x features, line lengths) of ``LINES_AT_ONCE`` lines at a time; a line sees its own shape and both neighbours'."""
    lines = ((line_shape(line[:-1]), float(len(line))) for line in BytesIO((text or b"") + b"\n"))
    block, before = list(islice(lines, LINES_AT_ONCE)), None
    while block:
        following = list(islice(lines, LINES_AT_ONCE))
        own = np.array([shape for shape, _ in block])
        edge = np.zeros(own.shape[1])
        before = np.vstack([edge if before is None else before, own[:-1]])
        after = np.vstack([own[1:], following[0][0] if following else edge])
        yield np.hstack([np.ones((len(own), 1)), own, own * own, before, after]), np.array([size for _, size in block])
        block, before = following, own[-1]


def line_features(text: bytes | None) -> tuple[np.ndarray, np.ndarray]:
    """(lines x features, line lengths) of all lines of a text."""
    features, sizes = zip(*line_blocks(text), strict=True)
    return np.vstack(features), np.concatenate(sizes)


def message(odds: np.ndarray, agree: float) -> np.ndarray:
    """What a line with these log odds says about its neighbour's, if equal labels score ``agree``."""
    return np.logaddexp(agree + odds, 0.0) - np.logaddexp(odds, agree)


def good_line_odds(own: Sequence[float], agree: float) -> array:
    """Log odds that each line of one text is good given the whole text, by forward-backward."""
    gain, last = exp(agree), len(own) - 1

    def pass_on(odds: float) -> float:
        ratio = exp(min(max(odds, -30.0), 30.0))
        return log((gain * ratio + 1) / (ratio + gain))

    total, told = array("d", own), 0.0
    for i in range(1, last + 1):
        told = pass_on(own[i - 1] + told)
        total[i] += told
    told = 0.0
    for i in range(last - 1, -1, -1):
        told = pass_on(own[i + 1] + told)
        total[i] += told
    return total


def fit_chain(features: list[np.ndarray], good: np.ndarray) -> tuple[np.ndarray, float]:
    """Weights of line features and of agreeing neighbours, by gradient ascent on the likelihood.

    Runs forward-backward over all texts at once, longest first, one line at a time.
    """
    order = np.argsort([-len(f) for f in features], kind="stable")
    features, good = [features[i] for i in order], good[order].astype(float)
    length = np.array([len(f) for f in features])
    start = np.concatenate([[0], np.cumsum(length)[:-1]])
    alive = [int((length > i).sum()) for i in range(length[0])]
    x, label = np.vstack(features), np.repeat(good, length)
    share = np.where(good == 1, 0.5 / (good == 1).sum(), 0.5 / (good == 0).sum())
    weight = np.repeat(share / length, length)
    theta, moment, spread = np.zeros(x.shape[1] + 1), 0.0, 0.0
    for step in range(1, TRAINING_STEPS + 1):
        own, agree = x @ theta[:-1], theta[-1]
        ahead, back = np.zeros(len(x)), np.zeros(len(x))
        for i in range(1, length[0]):
            at = start[: alive[i]] + i
            ahead[at] = message(own[at - 1] + ahead[at - 1], agree)
        for i in range(length[0] - 1, 0, -1):
            at = start[: alive[i]] + i
            back[at - 1] = message(own[at] + back[at], agree)
        gradient = x.T @ (weight * (label - sigmoid(own + ahead + back)))
        inner = np.ones(len(x), dtype=bool)
        inner[start] = False
        at = np.flatnonzero(inner)
        left, right = own[at - 1] + ahead[at - 1], own[at] + back[at]
        differ = sigmoid(np.logaddexp(left, right) - agree - np.logaddexp(0.0, left + right))
        gradient = np.append(gradient, weight[at] @ differ) - RIDGE * theta
        moment = 0.9 * moment + 0.1 * gradient
        spread = 0.99 * spread + 0.01 * gradient**2
        theta = theta + 0.1 * (moment / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
    return theta[:-1], float(theta[-1])


@dataclass(frozen=True)
class LineField:
    """Fitted weights of the field and of the curve from evidence to score."""

    weights: np.ndarray
    agree: float
    slope: float = 1.0
    offset: float = 0.0

    def evidence(self, text: bytes | None) -> float:
        """Share of the text, by length, that lies in good lines."""
        own, size = array("d"), array("d")
        for features, lengths in line_blocks(text):
            own.extend(features @ self.weights)
            size.extend(lengths)
        size, odds = np.array(size), np.array(good_line_odds(own, self.agree))
        return float(size @ sigmoid(odds) / size.sum())

    def score(self, text: bytes | None) -> float:
        return float(sigmoid(self.slope * self.evidence(text) + self.offset))


def fit_line_field(texts: list[bytes], good: np.ndarray) -> LineField | None:
    """Fit field and score curve on labelled texts; None unless both labels occur."""
    if not len(good) or good.min() == good.max():
        return None
    pieces, labels = [], []
    for text, label in zip(texts, good, strict=True):
        lines = line_features(text)[0]
        for i in range(0, len(lines), TRAINING_LINES):
            pieces.append(lines[i : i + TRAINING_LINES])
            labels.append(label)
    weights, agree = fit_chain(pieces, np.array(labels))
    field = LineField(weights, agree)
    evidence = np.array([[field.evidence(t), 1.0] for t in texts])
    share = np.where(good == 1, 0.5 / (good == 1).sum(), 0.5 / (good == 0).sum())
    slope, offset = fit_logistic(evidence, good.astype(float), share)
    return LineField(weights, agree, float(slope), float(offset))


def score_documents(docs: DataFrame, marks: DataFrame, id_col: str = "doc_id", text_col: str = "text", score: str = "score") -> DataFrame:
    """``docs`` with a quality score from 0 (bad) to 1 (good).

    ``marks`` holds ``id`` and ``quality`` (1 for good, 0 for bad) of the documents to learn from.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    sample = labelled_sample(texts, marks, "quality", SAMPLE_PER_LABEL, SAMPLE_CHARS)
    field = fit_line_field([t.encode() for t in sample["text"]], sample["quality"].to_numpy(dtype=int))
    if field is None:
        return docs.withColumn(score, F.lit(0.5))
    shared = docs.sparkSession.sparkContext.broadcast(field)

    @F.pandas_udf("double")
    def quality(texts: pd.Series) -> pd.Series:
        return pd.Series([shared.value.score(t) for t in texts], dtype="float64")

    return docs.withColumn(score, quality(F.col(text_col).cast("binary")))


def learnable(labels: DataFrame) -> DataFrame:
    """(id, quality) of the labels outside the held-out fold."""
    return labels.select(F.col("doc_id").alias("id"), "quality").filter(fold(F.col("id"), FOLDS) != HELD_OUT)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document; one fold of three is held out of the fit."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    scored = score_documents(docs.select("doc_id", "text"), learnable(labels))
    return scored.select(
        "doc_id",
        (fold(F.col("doc_id"), FOLDS) == HELD_OUT).alias("held_out"),
        "score",
        (F.col("score") >= GOOD).cast("int").alias("predicted"),
    )


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the classifier accepts, unchanged."""
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), "doc_id", "text")
    return score_documents(rows, learnable(labels)).filter(F.col("score") >= GOOD).select("row.*")
