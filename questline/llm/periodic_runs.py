"""Find stretches of text that repeat with a fixed period, such as looping boilerplate.

A run is a stretch of words in which every word equals the one a period earlier, at least
two periods and ``MIN_WORDS`` words long, that no neighbouring word extends.

Runs are found from squares, stretches that repeat once. Following Stoye and Gusfield
("Simple and flexible detection of contiguous repeats using a suffix tree", 2002) on an
enhanced suffix array: each LCP interval stands for the suffixes that share their first
``depth`` words. A suffix i starts a square that cannot be shifted right exactly if i and
i + depth part in that interval, which the inverse suffix array tells. Only the smaller
child of an interval is searched, in both directions, so all squares cost n log n steps.
Rotating a square left as far as it goes gives its run.

The documents of a batch are sorted together, apart from each other, with numpy operations
on whole arrays. No tree is built. Ranks of the doubling steps are kept: they also tell how
far two places of a text agree.

Defined cases: NULL, empty and short texts have no runs; rows that repeat an id are treated
alike; other columns do not matter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_WORDS = 12
# Intervals of fewer shared words are not needed: each shorter period has a multiple
# from 4 to 6, half of the shortest run, at which its runs are found too.
MIN_DEPTH = 4
WORDS_AT_ONCE = 1 << 19
PLACES_AT_ONCE = 1 << 22


class SharedPrefixes:
    """Suffix ranks of some word sequences after 1, 2, 4, … words; suffixes of two sequences never tie."""

    def __init__(self, words: np.ndarray, owner: np.ndarray, ends: np.ndarray):
        """``words`` are codes, ``owner`` numbers the sequence of each word, ``ends`` is where it stops."""
        self.size, self.levels = len(words), []
        ranks = self._ranked(owner.astype(np.int64) * (int(words.max(initial=0)) + 1) + words)
        self.repeated = np.arange(0)
        step = 1
        while True:
            self.levels.append(ranks)
            tied = self._tied(ranks)
            if step == MIN_DEPTH:
                self.repeated = tied
            if not len(tied) and step >= MIN_DEPTH:
                break
            ranks = ranks.copy()
            following = np.where(tied + step < ends[tied], ranks[np.minimum(tied + step, self.size - 1)] + 1, 0)
            order = np.lexsort((following, ranks[tied]))
            places, group, following = tied[order], ranks[tied][order], following[order]
            new_group = np.append(True, group[1:] != group[:-1])[: len(group)]
            new_rank = new_group | np.append(True, following[1:] != following[:-1])[: len(group)]
            index = np.arange(len(group))
            first = np.maximum.accumulate(np.where(new_group, index, 0))
            start = np.maximum.accumulate(np.where(new_rank, index, 0))
            ranks[places] = group + (start - first)
            step *= 2

    @staticmethod
    def _ranked(keys: np.ndarray) -> np.ndarray:
        """Place of the first equal key in sorted order, for each key."""
        order = np.argsort(keys, kind="stable")
        ordered = keys[order]
        starts = np.where(np.append(True, ordered[1:] != ordered[:-1])[: len(keys)], np.arange(len(keys)), 0)
        ranks = np.empty(len(keys), dtype=np.int32)
        ranks[order] = np.maximum.accumulate(starts)
        return ranks

    @staticmethod
    def _tied(ranks: np.ndarray) -> np.ndarray:
        """Places whose rank another place has too."""
        return np.flatnonzero(np.bincount(ranks, minlength=len(ranks))[ranks] > 1)

    def agree(self, a: np.ndarray, b: np.ndarray, backwards: bool = False) -> np.ndarray:
        """How many words agree from the places ``a`` and ``b`` on, or before them."""
        a, b, length = a.copy(), b.copy(), np.zeros(len(a), dtype=np.int64)
        for level in range(len(self.levels) - 1, -1, -1):
            step, ranks = 1 << level, self.levels[level]
            if backwards:
                a_from, b_from = a - length - step, b - length - step
            else:
                a_from, b_from = a + length, b + length
            inside = (np.minimum(a_from, b_from) >= 0) & (np.maximum(a_from, b_from) < self.size)
            same = inside & (ranks[np.where(inside, a_from, 0)] == ranks[np.where(inside, b_from, 0)])
            length += np.where(same, step, 0)
        return length


def _jump(depths: np.ndarray, direction: int, ties_stop: bool) -> np.ndarray:
    """For each boundary the nearest one in ``direction`` of smaller depth (or equal, with ``ties_stop``)."""
    stops = np.arange(len(depths)) + direction
    moving = np.arange(1, len(depths) - 1)
    while len(moving):
        at = depths[stops[moving]]
        moving = moving[(at > depths[moving]) | ((at == depths[moving]) & (not ties_stop))]
        stops[moving] = stops[stops[moving]]
    return stops


def squares(shared: SharedPrefixes) -> tuple[np.ndarray, np.ndarray]:
    """(start, period) of the squares of ``MIN_DEPTH`` words or more that cannot be shifted right."""
    places = shared.repeated
    suffixes = places[np.argsort(shared.levels[-1][places])]
    found_at, found_period = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    if not len(suffixes):
        return found_at[0], found_period[0]
    inverse = np.full(shared.size, -1)
    inverse[suffixes] = np.arange(len(suffixes))
    # the boundary k lies between the suffixes k - 1 and k; the outermost ones stop every interval
    depths = np.concatenate([[-1], shared.agree(suffixes[:-1], suffixes[1:]), [-1]])
    left, right = _jump(depths, -1, ties_stop=True), _jump(depths, 1, ties_stop=False)
    boundaries = np.flatnonzero(depths >= MIN_DEPTH)
    left, right, depths = left[boundaries], right[boundaries], depths[boundaries]
    left_is_smaller = boundaries - left <= right - boundaries
    start = np.where(left_is_smaller, left, boundaries)
    count = np.where(left_is_smaller, boundaries - left, right - boundaries)
    other = np.where(left_is_smaller, boundaries, left), np.where(left_is_smaller, right, boundaries)
    cuts = np.searchsorted(np.cumsum(count), np.arange(PLACES_AT_ONCE, count.sum() + PLACES_AT_ONCE, PLACES_AT_ONCE))
    for low, high in zip(np.append(0, cuts[:-1] + 1), cuts + 1, strict=True):
        part = slice(low, high)
        which = np.repeat(np.arange(len(count[part])), count[part])
        offset = np.arange(len(which)) - np.repeat(np.cumsum(count[part]) - count[part], count[part])
        suffix, depth = suffixes[start[part][which] + offset], depths[part][which]
        for partner, first in ((suffix + depth, suffix), (suffix - depth, suffix - depth)):
            inside = (partner >= 0) & (partner < shared.size)
            rank = np.where(inside, inverse[np.where(inside, partner, 0)], -1)
            hit = (rank >= other[0][part][which]) & (rank < other[1][part][which])
            found_at.append(first[hit])
            found_period.append(depth[hit])
    return np.concatenate(found_at), np.concatenate(found_period)


def find_runs(words: np.ndarray, owner: np.ndarray, ends: np.ndarray) -> pd.DataFrame:
    """Runs (start, stop, period) of several sequences of word codes that lie one after another."""
    shared = SharedPrefixes(words, owner, ends)
    at, period = squares(shared)
    start = at - shared.agree(at, at + period, backwards=True)
    runs = pd.DataFrame({"start": start, "stop": at + 2 * period, "period": period})
    runs = runs.groupby(["start", "stop"], as_index=False)["period"].min()
    start, stop = runs["start"].to_numpy(), runs["stop"].to_numpy()
    for shorter in range(MIN_DEPTH - 1, 0, -1):
        repeats = shared.agree(start, np.minimum(start + shorter, shared.size - 1)) >= stop - start - shorter
        runs.loc[repeats & (stop - start > shorter), "period"] = shorter
    length = runs["stop"] - runs["start"]
    return runs[length >= np.maximum(MIN_WORDS, 2 * runs["period"])]


def _batch_runs(texts: list[list[bytes]]) -> tuple[list[list[dict]], list[bytes]]:
    """Runs and remaining text of each list of words."""
    sizes = np.array([len(words) for words in texts])
    starts = np.cumsum(sizes) - sizes
    together = np.empty(sizes.sum(), dtype=object)
    together[:] = [word for words in texts for word in words]
    codes = pd.factorize(together)[0]
    owner = np.repeat(np.arange(len(texts)), sizes)
    runs = find_runs(codes, owner, np.repeat(starts + sizes, sizes))
    listed: list[list[dict]] = [[] for _ in texts]
    kept = {}
    runs = runs.assign(owner=owner[runs["start"]]).sort_values(["start", "period"])
    for start, stop, period, number in runs[["start", "stop", "period", "owner"]].itertuples(index=False):
        offset = int(starts[number])
        listed[number].append({"start": int(start) - offset, "length": int(stop - start), "period": int(period)})
        kept.setdefault(number, np.ones(sizes[number], dtype=bool))[start + period - offset : stop - offset] = False
    rest = [
        b" ".join(words if number not in kept else [w for w, keep in zip(words, kept[number], strict=True) if keep])
        for number, words in enumerate(texts)
    ]
    return listed, rest


RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, runs, collapsed) of every row of ``docs``.

    ``runs`` lists (start, length, period), counted in words, by start and period.
    ``collapsed`` is the text's words without the repeats: of each run its first period stays.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            low, waiting, size = 0, [], 0
            for high, text in enumerate(batch.column(1), start=1):
                words = (text.as_py() or b"").split()
                waiting.append(words)
                size += len(words)
                if size >= WORDS_AT_ONCE or high == len(batch):
                    runs, rest = _batch_runs(waiting)
                    columns = [batch.column(0)[low:high], pa.array(runs, RUNS), pa.array(rest, pa.binary()).cast(pa.string())]
                    yield pa.RecordBatch.from_arrays(columns, ["id", "runs", "collapsed"])
                    low, waiting, size = high, [], 0

    rows = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").cast("binary").alias("text"))
    schema = "runs array<struct<start: long, length: long, period: long>>, collapsed string"
    found = rows.mapInArrow(scan, f"id {rows.schema['id'].dataType.simpleString()}, {schema}")
    return found.withColumnRenamed("id", id_col)
