"""Ranked search: the best documents for each of many queries, by exact integer scores."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from tradeflow.llm.arrays import bounded
from tradeflow.session import cut_lineage

# Letters, digits and all bytes beyond ASCII make up terms; everything else parts them.
TERM_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()
SLICE = 1 << 22
BLOCK_ITEMS, BLOCK_BYTES = 1024, 4 << 20
TILE_DOCS, TILE_TERMS = 512, 4096
MOST_IMPACT = 1_000_000
EXACT = 1 << 53


def count_terms(text: bytes) -> Counter:
    """How often each term stands in ``text``; long texts are counted slice by slice."""
    found: Counter = Counter()
    text = text.translate(TERM_BYTES)
    at = 0
    while at < len(text):
        to = at + SLICE
        if to < len(text):
            cut = text.rfind(b" ", at, to)
            to = cut if cut > at else text.find(b" ", to)
            to = len(text) if to < 0 else to
        found.update(text[at:to].split())
        at = to
    return found


def item_blocks(items: DataFrame) -> Iterator[list[Row]]:
    """The distinct rows of ``items`` in blocks of bounded number and size (or one long item)."""
    block, held = [], 0
    texts = items.select("item_id", F.coalesce("text", F.lit("")).cast("binary").alias("text")).distinct()
    for row in texts.toLocalIterator():
        if block and (len(block) == BLOCK_ITEMS or held + len(row.text) > BLOCK_BYTES):
            yield block
            block, held = [], 0
        block.append(row)
        held += len(row.text)
    if block:
        yield block


def term_counts(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Each document's number of terms, and which terms of ``vocabulary`` it holds how often."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches):
            sizes, terms, times = [], [], []
            for text in batch.column("text").to_pylist():
                counts = count_terms(text or b"")
                known = [w for w in counts if w in vocabulary]
                sizes.append(counts.total())
                terms.append(np.array([vocabulary[w] for w in known], np.int32).tobytes())
                times.append(np.array([counts[w] for w in known], np.int32).tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(terms, pa.binary()),
                 pa.array(times, pa.binary())], ["doc_id", "size", "terms", "times"])

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(run, "doc_id long, size long, terms binary, times binary")


def document_frequencies(counts: DataFrame, terms: int) -> np.ndarray:
    """Number of documents that hold each of the ``terms`` terms of the vocabulary."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(terms, np.int64)
        for batch in batches:
            held = b"".join(batch.column("terms").to_pylist())
            found += np.bincount(np.frombuffer(held, np.int32), minlength=terms)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(terms)), pa.array(found)], ["term", "docs"])

    summed = counts.select("terms").mapInArrow(run, "term long, docs long").groupBy("term").agg(F.sum("docs").alias("docs"))
    result = np.zeros(terms, np.int64)
    for row in summed.toLocalIterator():
        result[row.term] = row.docs
    return result


def best(item: np.ndarray, score: np.ndarray, doc: np.ndarray, unknown: np.ndarray, top: int) -> np.ndarray:
    """Places of the ``top`` rows of each item: highest score first, then lowest id, null ids last."""
    order = np.lexsort((doc, unknown, -score, item))
    ranked = item[order]
    first = np.searchsorted(ranked, ranked, side="left")
    return order[np.arange(len(order)) - first < top]


def search_block(docs: DataFrame, block: list[Row], top: int) -> DataFrame:
    """The ``top`` documents for each item of ``block``."""
    held = [count_terms(row.text) for row in block]
    vocabulary = {w: i for i, w in enumerate(sorted(set().union(*held)))}
    counts = cut_lineage(term_counts(docs, vocabulary))
    whole = counts.agg(F.count_if(F.col("size") > 0).alias("docs"), F.sum("size").alias("size")).first()
    known, length = whole.docs, whole.size or 1
    holders = document_frequencies(counts, len(vocabulary)).tolist()
    weights = [math.floor(1000 * math.log((2 * known + 2) / (2 * n + 1))) for n in holders]
    # A tile's sums stay below 2^53, up to which float64 holds every whole number.
    width = max(1, min(TILE_TERMS, (EXACT - 1) // (MOST_IMPACT * max([1, *map(abs, weights)]))))
    wanted = [np.array(sorted(vocabulary[w] for w in words), np.int64) for words in held]
    ids = [row.item_id for row in block]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matrix = np.zeros((len(vocabulary), len(ids)))
        for i, terms in enumerate(wanted):
            matrix[terms, i] = np.array(weights, np.float64)[terms]
        kept = [np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, bool)]
        least = np.ones(len(ids), np.int64)
        for batch in batches:
            for at in range(0, len(batch), TILE_DOCS):
                tile = batch.slice(at, TILE_DOCS)
                scores = tile_scores(tile, matrix, width, known, length)
                if len(tile) > top:
                    floor = np.maximum(least, np.partition(scores, len(tile) - top, axis=0)[len(tile) - top])
                else:
                    floor = least
                row, item = np.nonzero(scores >= floor)
                unknown = tile.column("doc_id").is_null().to_numpy(zero_copy_only=False)
                doc = tile.column("doc_id").fill_null(0).to_numpy()
                kept = [np.concatenate(p) for p in zip(kept, (item, scores[row, item], doc[row], unknown[row]), strict=True)]
                order = best(*kept, top)
                kept = [k[order] for k in kept]
                many = np.bincount(kept[0], minlength=len(ids))
                last = np.cumsum(many) - 1
                least = np.where(many == top, kept[1][last] if len(order) else 1, 1)
        item, score, doc, unknown = kept
        yield pa.RecordBatch.from_arrays(
            [pa.array(item), pa.array(doc, mask=unknown), pa.array(score)], ["item", "doc_id", "score"])

    found = counts.mapInArrow(run, "item long, doc_id long, score long")
    place = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    named = F.element_at(F.array(*[F.lit(i) for i in ids]), (F.col("item") + 1).cast("int"))
    return found.withColumn("rank", F.row_number().over(place)).where(F.col("rank") <= top).select(
        named.alias("item_id"), "rank", "doc_id", "score")


def tile_scores(tile: pa.RecordBatch, matrix: np.ndarray, width: int, known: int, length: int) -> np.ndarray:
    """Scores of the tile's documents (rows) for all items (columns): impacts times weights.

    Only terms that some document of the tile holds take part, at most ``width`` at a time.
    """
    terms = tile.column("terms").to_pylist()
    term = np.frombuffer(b"".join(terms), np.int32)
    times = np.frombuffer(b"".join(tile.column("times").to_pylist()), np.int32).astype(np.int64)
    row = np.repeat(np.arange(len(tile)), [len(t) // 4 for t in terms])
    # Python's whole numbers never overflow, however many words there are.
    much = np.array([10 + 90 * n * known // length for n in tile.column("size").to_pylist()], np.int64)
    impact = 1_000_000_000 * times // (1000 * times + 8 * much[row])
    present, column = np.unique(term, return_inverse=True)
    scores = np.zeros((len(tile), matrix.shape[1]), np.int64)
    for at in range(0, len(present), width):
        inside = (column >= at) & (column < at + width)
        some = present[at:at + width]
        dense = np.zeros((len(tile), len(some)))
        dense[row[inside], column[inside] - at] = impact[inside]
        scores += (dense @ matrix[some]).astype(np.int64)
    return scores


def search(docs: DataFrame, items: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` documents of ``docs`` (doc_id, text) for each row of ``items`` (item_id, text).

    A term is a run of letters, digits and characters beyond ASCII; only A-Z are lower-cased.  A
    document scores the sum, over the item's distinct terms, of the term's weight (higher the fewer
    documents hold it) times its impact (higher the more often it stands in the document, lower in
    documents longer than average).  All numbers are whole, so scores are exact.

    Items are worked on in blocks of bounded size.  For each block, the documents' counts of the
    block's terms are stored once; dense tiles of them are then multiplied with the items' weights,
    and every task keeps its best documents for each item.

    Returns item_id, ``rank`` (from 1), doc_id (a long) and ``score``.  Documents with score 0 are
    left out, so an item can have fewer rows or none.  Equal scores are ranked by doc_id, null last.
    A null text has no terms.  Repeated documents each take a rank.  Equal items count once; items
    with one item_id and different texts are ranked apart.  Other columns are ignored.
    """
    found = [search_block(docs, block, top) for block in item_blocks(items)]
    kind = items.schema["item_id"].dataType.simpleString()
    none = docs.sparkSession.createDataFrame([], f"item_id {kind}, rank int, doc_id long, score long")
    return reduce(DataFrame.union, found, none)
