"""Document fingerprints by locally consistent parsing.

A text is cut into phrases at places that depend only on a few characters around them, each
phrase gets a name that depends only on its content, and the names are cut into phrases again.
Texts that share a passage therefore share the names inside it, wherever the passage stands.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeflow.llm.arrays import BATCH_BYTES, bounded, mix, span_hashes, text_points

LEVELS = 3
SLOTS = 64
EMPTY = 0xFFFF
HEAD = 255


def toss_coins(names: np.ndarray, heads: np.ndarray, rounds: int = 4) -> np.ndarray:
    """Labels below 6 that depend on a few names to the left, and differ between neighbours.

    At ``heads``, where texts start, the label is ``HEAD``, so no text depends on the one before it.

    Each round replaces a label by the lowest bit in which it differs from its left neighbour's:
    the bit's place and value.  Neighbours must differ to begin with.
    """
    labels = names
    for _ in range(rounds):
        changed = labels ^ np.concatenate([labels[:1] ^ labels.dtype.type(1), labels[:-1]])
        lowest = changed & (~changed + labels.dtype.type(1))
        place = np.bitwise_count(lowest - labels.dtype.type(1))
        value = (labels & lowest) != 0
        labels = place * np.uint8(2) + value.astype(np.uint8)
        labels[heads] = HEAD
    return labels


def phrases(names: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One level up: the names of all phrases, and where each text's phrases start."""
    if not len(names):
        return names, starts
    first = np.zeros(len(names) + 1, bool)
    first[starts] = True
    new = first[:-1].copy()
    new[1:] |= names[1:] != names[:-1]
    runs = np.flatnonzero(new)
    lengths = np.diff(np.append(runs, len(names)))
    names = np.where(lengths > 1, mix(names[runs] + lengths.astype(np.uint64)), names[runs])
    starts = np.searchsorted(runs, starts)
    # Texts stand end to end; each is parsed as if a fixed name stood before it.
    first = np.zeros(len(names) + 1, bool)
    first[starts] = True
    begins = np.flatnonzero(first[:-1])
    apart = np.insert(names, begins, np.uint64(1))
    heads = begins + np.arange(len(begins))
    labels = toss_coins(apart, heads)
    cut = np.zeros(len(apart), bool)
    cut[1:-1] = (labels[1:-1] > labels[:-2]) & (labels[1:-1] > labels[2:])
    kept = np.ones(len(apart), bool)
    kept[heads] = False
    cut = cut[kept] | first[:-1]
    at = np.flatnonzero(cut)
    return span_hashes(names, at, np.append(at[1:], len(names))), np.searchsorted(at, starts)


def sketches(texts: pa.Array, levels: int = LEVELS) -> np.ndarray:
    """For each text, the smallest 16-bit phrase name in each of ``SLOTS`` slots.

    Slots that a text's longest phrases leave empty, as those of short texts do, are filled from the
    phrases one level below, and so on.
    """
    points, starts = text_points(texts)
    parsed = [(mix(points.astype(np.uint64) + np.uint64(2)), starts)]
    for _ in range(levels):
        parsed.append(phrases(*parsed[-1]))
    found = np.full(len(texts) * SLOTS, EMPTY, ">u2")
    for names, starts in reversed(parsed[1:]):
        row = np.repeat(np.arange(len(texts)), np.diff(starts))
        unfilled = (found == EMPTY).reshape(len(texts), SLOTS).any(1)[row]
        names, row = names[unfilled], row[unfilled]
        slot = (names >> np.uint64(58)).astype(np.int64) % SLOTS
        value = ((names >> np.uint64(8)) % np.uint64(EMPTY)).astype(np.int64)
        keys = np.sort((row * SLOTS + slot) << 16 | value)
        place = keys >> 16
        least = np.ones(len(keys), bool)
        least[1:] = place[1:] != place[:-1]
        least &= found[place] == EMPTY
        found[place[least]] = keys[least] & 0xFFFF
    return found.reshape(len(texts), SLOTS)


def likeness(some: np.ndarray, others: np.ndarray) -> np.ndarray:
    """The share of phrases that two sketches have in common, from 0 to 1; 1 for two empty texts."""
    used = (some != EMPTY) | (others != EMPTY)
    same = ((some == others) & used).sum(1)
    return np.where(used.any(1), same / np.maximum(used.sum(1), 1), 1.0)


def describe(texts: list[str]) -> list[pa.Array]:
    """The columns of :func:`edited_fingerprints` for all texts but the last, each with the one after it."""
    sizes = [len(t) for t in texts[:-1]]
    edited = [t[:n - n // 4] + after[:n // 4] for t, after, n in zip(texts, texts[1:], sizes, strict=False)]
    own, other = sketches(pa.array(texts, pa.string())), sketches(pa.array(edited, pa.string()))
    return [pa.array(sizes, pa.int64()), pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited], pa.string()),
            pa.array([row.tobytes().hex() for row in own[:-1]], pa.string()),
            pa.array([row.tobytes().hex() for row in other], pa.string()),
            pa.array(likeness(own[:-1], other)), pa.array(likeness(own[:-1], own[1:]))]


def with_next(docs: DataFrame, work: Callable[[list[str]], list[pa.Array]], columns: str,
              ranges: int | None = None) -> DataFrame:
    """Apply ``work`` to texts in order of doc_id, each with the next one; the last is next to the first.

    ``work`` gets some texts that follow each other and returns ``columns`` for all but the last.

    The ids are cut into ``ranges`` of about as many rows, by default one for each shuffle partition.
    Each range also receives the first row of the range after it, so a single shuffle of the texts is
    enough.  Tasks read their range in batches, so it may be of any size.
    """
    spark = docs.sparkSession
    keyed = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
                        F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("key"))
    ranges = ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = keyed.approxQuantile("key", [i / ranges for i in range(1, ranges)], 0.1 / ranges) if ranges > 1 else []
    bounds = spark.sparkContext.broadcast(np.unique(np.array(cuts, np.float64)).astype(np.int64))

    @F.arrow_udf("int")
    def range_of(keys: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(bounds.value, keys.to_numpy(), side="right").astype(np.int32))

    first = sorted((r.range, r.key) for r in keyed.select(range_of("key").alias("range"), "key")
                   .groupBy("range").agg(F.min("key").alias("key")).collect())
    before = {key: first[i - 1][0] for i, (_, key) in enumerate(first)}
    targets = spark.sparkContext.broadcast((np.array(sorted(before)), np.array([before[k] for k in sorted(before)])))

    @F.arrow_udf("int")
    def also_in(keys: pa.Array) -> pa.Array:
        heads, ranges_before = targets.value
        keys = keys.to_numpy()
        at = np.minimum(np.searchsorted(heads, keys), len(heads) - 1)
        return pa.array(ranges_before[at].astype(np.int32), mask=heads[at] != keys)

    def pair(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in bounded(batches, most=BATCH_BYTES // 4):
            both = batch if held is None else pa.concat_batches([held, batch])
            n = both.num_rows - 1
            if n:
                found = pa.RecordBatch.from_arrays(
                    [both.column("doc_id").slice(0, n), *work(both.column("text").to_pylist())], names)
                yield found.filter(pa.array(~both.column("copy").to_numpy(zero_copy_only=False)[:n]))
            held = both.slice(n)

    placed = keyed.select("*", range_of("key").alias("range"), also_in("key").alias("also"))
    placed = placed.select("doc_id", "text", "key", F.explode(F.array_compact(F.array(
        F.struct("range", F.lit(False).alias("copy")),
        F.when(F.col("also").isNotNull(), F.struct(F.col("also").alias("range"), F.lit(True).alias("copy")))))).alias("to"))
    placed = placed.select("doc_id", "text", "key", "to.range", "to.copy")
    kind = docs.schema["doc_id"].dataType.simpleString()
    names = ["doc_id", *(c.split()[0] for c in columns.split(", "))]
    return placed.repartitionById(ranges, F.col("range")).sortWithinPartitions("range", "copy", "key", "text").mapInArrow(
        pair, f"doc_id {kind}, {columns}")


def edited_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprint each text and an edited one, whose last quarter comes from the next document.

    Returns doc_id, ``n_chars``, ``edited_sha256``, both fingerprints in hexadecimal digits, and the
    likeness of the text's fingerprint to the edited text's and to the next document's.  A null text
    is an empty one.  Rows with a null doc_id come first, and rows with one doc_id follow each other
    by text.  Other columns are ignored; an empty table gives no rows.
    """
    return with_next(docs, describe, "n_chars long, edited_sha256 string, fingerprint string, "
                     "edited_fingerprint string, near_edited double, near_next double")
