"""Finding benchmark passages in documents, also when a few of their characters were changed.

A passage of m characters with at most k edits still shares m - q + 1 - kq of its q-grams with
the text, all near one diagonal (place in the text less place in the passage).  Shared q-grams are
counted in overlapping bands of diagonals; bands with enough of them are aligned to be sure.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.llm.arrays import distinct, mix, parts, text_points

# Characters of a q-gram; shorter ones serve passages that could not share any after all their edits.
GRAM, SHORT_GRAM = 8, 4
SHORTEST = 8
# Shared q-grams that are looked at together; repetitive texts share very many with repetitive passages.
MOST_SHARED = 1 << 20
BLOCK_CHARACTERS = 2 << 20
FILTER_BITS = 22
STEP = 0x9E3779B97F4A7C15


def plain_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Code points in lower case, with each run of ASCII white space as one space."""
    points, starts = text_points(pc.utf8_lower(texts))
    space = (points == 32) | ((points >= 9) & (points <= 13))
    points = np.where(space, np.uint32(32), points)
    kept = np.ones(len(points), bool)
    kept[1:] = ~(space[1:] & space[:-1])
    kept[starts[:-1][starts[:-1] < len(points)]] = True
    return points[kept], np.concatenate([[0], np.cumsum(kept)])[starts]


def grams(points: np.ndarray, size: int = GRAM) -> np.ndarray:
    """A hash of the ``size`` characters from every place on (a power of two of them)."""
    found, width, step = points.astype(np.uint64), 1, STEP
    while width < size:
        found = found[:-width] * np.uint64(step) + found[width:] if len(found) > width else found[:0]
        width, step = 2 * width, step * step % (1 << 64)
    return mix(found)


@dataclass
class Passages:
    """A block of benchmark passages and the places of their q-grams."""

    ids: list
    texts: list[str]
    error: float
    gram: int = GRAM
    sizes: np.ndarray = field(init=False)

    def __post_init__(self) -> None:
        self.points, self.starts = plain_points(pa.array(self.texts, pa.string()))
        self.sizes = np.diff(self.starts)
        self.edits = (self.sizes * self.error).astype(np.int64)
        # Of passages in which edits can change every q-gram, none is looked for here.
        self.fit = (self.sizes >= SHORTEST) & (self.sizes >= self.gram * (self.edits + 1))
        found = grams(self.points, self.gram)
        place = np.arange(len(found))
        item = np.searchsorted(self.starts, place, side="right") - 1
        inside = (place + self.gram <= self.starts[item + 1]) & self.fit[item]
        found, self.item, self.place = found[inside], item[inside], (place - self.starts[item])[inside]
        order = np.argsort(found, kind="stable")
        self.item, self.place = self.item[order], self.place[order]
        self.distinct, self.first, self.count = np.unique(found[order], return_index=True, return_counts=True)
        self.filter = np.zeros(1 << FILTER_BITS, bool)
        self.filter[self.distinct >> np.uint64(64 - FILTER_BITS)] = True

    def shared(self, points: np.ndarray, starts: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """Text row, passage, place in it and diagonal of every q-gram that a text shares with it.

        They come in slices of the texts.  Each slice goes back by more than the longest passage, so
        that no passage is cut.
        """
        found = grams(points, self.gram)
        at = np.flatnonzero(self.filter[found >> np.uint64(64 - FILTER_BITS)])
        known = np.searchsorted(self.distinct, found[at])
        same = self.distinct[np.minimum(known, len(self.distinct) - 1)] == found[at]
        at, known = at[same], known[same]
        row = np.searchsorted(starts, at, side="right") - 1
        inside = at + self.gram <= starts[row + 1]
        at, known, row = at[inside], known[inside], row[inside]
        times = self.count[known]
        total = np.cumsum(times)
        reach = int((self.sizes + self.edits).max(initial=0)) + self.gram
        begin, end = 0, 0
        while end < len(at):
            end = int(np.searchsorted(total, total[begin] - times[begin] + MOST_SHARED, side="right"))
            end = max(end, int(np.searchsorted(at, at[begin] + 2 * reach)))
            part = slice(begin, end)
            many = times[part]
            which = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many - self.first[known[part]], many)
            place = self.place[which]
            yield np.repeat(row[part], many), self.item[which], place, np.repeat(at[part], many) - place
            if end < len(at):
                begin = int(np.searchsorted(at, at[end] - reach))

    def candidates(self, row: np.ndarray, item: np.ndarray, place: np.ndarray, diagonal: np.ndarray) -> tuple[np.ndarray, ...]:
        """Row, passage and lowest diagonal of each band with enough of the shared q-grams."""
        need = self.sizes - self.gram + 1 - self.gram * self.edits
        # Pairs of row and passage, then their bands, are numbered as they occur: one key of all
        # columns can exceed 64 bits.  A pair with too few shared q-grams has no band with enough.
        pairs, pair, many = np.unique(row * len(self.ids) + item, return_inverse=True, return_counts=True)
        likely = many[pair] >= need[item]
        pair, item, place, diagonal = pair[likely], item[likely], place[likely], diagonal[likely]
        longest = int(self.sizes.max(initial=0)) + 1
        band = (diagonal + longest) // (self.edits[item] + 1)
        span = int(band.max(initial=0)) + 2
        # A band and the next one count together; a place in the passage counts once.
        own = pair * span + band + 1
        bands, number = np.unique(np.concatenate([own, own - 1]), return_inverse=True)
        counts = np.bincount(distinct(number * longest + np.tile(place, 2)) // longest, minlength=len(bands))
        row, item = np.divmod(pairs[bands // span], len(self.ids))
        enough = counts >= need[item]
        row, item, band = row[enough], item[enough], bands[enough] % span - 1
        return row, item, band * (self.edits[item] + 1) - longest

    def align(self, points: np.ndarray, starts: np.ndarray, row: int, item: int, diagonal: int) -> tuple[int, int]:
        """Fewest edits that turn the passage into a part of the text in this band, and its start."""
        edits, size = int(self.edits[item]), int(self.sizes[item])
        low, width = diagonal - edits, 2 * (edits + 1) + 2 * edits
        begin, end = int(starts[row]), int(starts[row + 1])
        text = np.full(size + width, -1, np.int64)
        left, right = max(begin, low), min(end, low + size + width)
        text[left - low:right - low] = points[left:right]
        passage = self.points[self.starts[item]:self.starts[item + 1]]
        steps, cost = np.arange(width), np.zeros(width, np.int64)
        for i in range(size):
            now = cost + (text[i:i + width] != passage[i])
            now[:-1] = np.minimum(now[:-1], cost[1:] + 1)
            cost = np.minimum.accumulate(now - steps) + steps
            if cost.min() > edits:
                return edits + 1, 0
        return int(cost.min()), max(0, low + int(cost.argmin()) - begin)

    def find(self, texts: pa.Array) -> list[list[dict]]:
        """For each text, the passages that it holds."""
        points, starts = plain_points(texts)
        best: dict[tuple[int, int], tuple[int, int]] = {}
        if len(self.distinct):
            for shared in self.shared(points, starts):
                for row, item, diagonal in zip(*(x.tolist() for x in self.candidates(*shared)), strict=True):
                    if best.get((row, item), (1, 0))[0]:
                        edits, at = self.align(points, starts, row, item, diagonal)
                        if edits <= self.edits[item]:
                            best[row, item] = min(best.get((row, item), (edits, at)), (edits, at))
        found: list[list[dict]] = [[] for _ in range(len(texts))]
        for (row, item), (edits, at) in sorted(best.items()):
            found[row].append({"item_id": self.ids[item], "start": at, "edits": edits})
        return found


def indexed(ids: list, texts: list[str], error: float) -> Iterator[Passages]:
    """Passages with long q-grams, and again with short ones those that need them."""
    block = Passages(ids, texts, error)
    yield block
    short = np.flatnonzero(~block.fit & (block.sizes >= SHORTEST)).tolist()
    if short:
        yield Passages([ids[i] for i in short], [texts[i] for i in short], error, SHORT_GRAM)


def blocks(benchmark: DataFrame, error: float, most: int = BLOCK_CHARACTERS) -> Iterator[Passages]:
    """The benchmark (item_id, text) in blocks of at most ``most`` characters, or one passage."""
    ids, texts, size = [], [], 0
    rows = benchmark.select("item_id", F.col("text").cast("string").alias("text")).where("text IS NOT NULL")
    for item_id, text in rows.toLocalIterator():
        if texts and size + len(text) > most:
            yield from indexed(ids, texts, error)
            ids, texts, size = [], [], 0
        ids.append(item_id)
        texts.append(text)
        size += len(text)
    if texts:
        yield from indexed(ids, texts, error)


def passages_in(spark: SparkSession, benchmark: DataFrame, text: str = "text", error: float = 0.1) -> Column:
    """An array of the benchmark passages that each text holds: item_id, ``start`` and ``edits``.

    Case and white space do not matter.  Up to ``error`` of a passage's characters may be changed,
    added or missing.  ``start`` counts characters with runs of white space as one.  A passage is
    reported once for a text, where it fits best.  Null and empty texts hold nothing; null passages
    and those shorter than 8 characters are never found.  The benchmark is searched in blocks of
    bounded size, every text against every block.  ``error`` is at most an eighth, so that even the
    shortest passages share a few characters in a row with their edited copies.
    """
    if not 0 <= error <= 1 / GRAM:
        raise ValueError("error must lie between 0 and an eighth")
    kind = f"array<struct<item_id:{benchmark.schema['item_id'].dataType.simpleString()},start:long,edits:long>>"
    found = F.array().cast(kind)
    for block in blocks(benchmark, error):
        found = F.concat(found, search(spark.sparkContext.broadcast(block), kind)(F.col(text).cast("string")))
    return found


def search(block: Broadcast, kind: str) -> Callable[[Column], Column]:
    """The function that finds the passages of one block in a text column."""
    @F.arrow_udf(kind)
    def found(texts: pa.Array) -> pa.Array:
        texts = texts.fill_null("")
        rows = [x for part in parts(texts) for x in block.value.find(texts.slice(*part))]
        return pa.array(rows, pa.list_(pa.struct([
            ("item_id", pa.array(block.value.ids).type), ("start", pa.int64()), ("edits", pa.int64())])))

    return found
