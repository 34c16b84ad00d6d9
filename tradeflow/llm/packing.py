"""Packing token ids of documents into training windows of one length, with little padding."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeflow.llm.arrays import bounded
from tradeflow.llm.tokens import definition_of, encoder, with_end

BLOCK_TOKENS = 8 << 20
OUTPUT_BYTES = 4 << 20
PIECE = ("doc_id {id}, start long, length long, doc_tokens long, sequence_id long, offset long, "
         "ids binary")


class OpenWindows:
    """Windows with room left, found by a segment tree over their remaining capacity."""

    def __init__(self, size: int):
        self.leaves = 1 << size.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.windows: list[list[int]] = [[] for _ in range(size + 1)]

    def add(self, window: int, room: int) -> None:
        self.windows[room].append(window)
        self._change(room, 1)

    def _change(self, room: int, by: int) -> None:
        node = room + self.leaves
        while node:
            self.count[node] += by
            node >>= 1

    def take_tightest(self, need: int) -> tuple[int, int] | None:
        """Remove and return the fullest window that still has ``need`` left, with its room."""
        node = need + self.leaves
        if not self.count[node]:
            while node > 1 and (node & 1 or not self.count[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if self.count[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._change(room, -1)
        return self.windows[room].pop(), room


def best_fit_decreasing(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The window and the offset in it of each piece; no piece is longer than ``size``."""
    windows, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    free, opened = OpenWindows(size), 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        found = free.take_tightest(length)
        if found is None:
            found, opened = (opened, size), opened + 1
        window, room = found
        windows[i], offsets[i] = window, size - room
        if room > length:
            free.add(window, room - length)
    return windows, offsets


def cut(doc_tokens: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document, start and length of each piece: full windows, then what is left."""
    parts = -(-doc_tokens // size)
    doc = np.repeat(np.arange(len(doc_tokens)), parts)
    start = (np.arange(len(doc)) - np.repeat(np.cumsum(parts) - parts, parts)) * size
    return doc, start, np.minimum(size, doc_tokens[doc] - start)


def pack_documents(docs: DataFrame, tokenizer_file: str, size: int = 2048, end_id: int = 1,
                   block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """Tokenise ``docs`` (doc_id, text) and place every id in exactly one window.

    Returns one row per piece: its document's id, ``start`` and ``length`` in the document's ids,
    ``doc_tokens`` (all of the document's ids), ``sequence_id``, ``offset`` in that sequence, and
    ``ids`` (little-endian unsigned 32-bit).  Offsets of a sequence leave no gap.

    Each task packs what it reads in blocks of ``block_tokens`` ids, so nothing is shuffled and
    memory does not depend on the input; only a block's last few windows can stay part empty.

    A null or empty text gives one piece, the end id.  Repeated rows are packed each on their own.
    A null doc_id is kept.  Other columns are ignored.  An empty table gives no rows.
    """
    definition = docs.sparkSession.sparkContext.broadcast(definition_of(tokenizer_file))
    kind = docs.schema["doc_id"].dataType.simpleString()

    def pack(block: list[tuple[pa.Array, np.ndarray, np.ndarray]], first: int):
        doc_ids = pa.concat_arrays([b[0] for b in block])
        ids = np.concatenate([b[1] for b in block])
        tokens = np.concatenate([np.diff(b[2]) for b in block])
        begins = np.cumsum(tokens) - tokens
        doc, start, length = cut(tokens, size)
        window, offset = best_fit_decreasing(length, size)
        order = np.lexsort((offset, window))
        for part in np.array_split(order, max(1, len(ids) * 4 // OUTPUT_BYTES)):
            at, n = (begins[doc] + start)[part], length[part]
            ends = np.zeros(len(part) + 1, np.int64)
            np.cumsum(n, out=ends[1:])
            held = ids[np.arange(ends[-1]) + np.repeat(at - ends[:-1], n)].astype("<u4")
            binary = pa.Array.from_buffers(pa.binary(), len(part), [
                None, pa.py_buffer((ends * 4).astype(np.int32)), pa.py_buffer(held)])
            yield pa.RecordBatch.from_arrays([
                doc_ids.take(pa.array(doc[part])), *map(pa.array, (
                    start[part], n, tokens[doc[part]], window[part] + first, offset[part])), binary,
            ], ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder(definition.value)
        first, block, held = TaskContext.get().partitionId() << 33, [], 0
        for batch in bounded(batches):
            ids, starts = with_end(*words.encode(batch.column("text")), end_id)
            # A copy, since a column of a batch keeps the whole batch with its texts in memory.
            block.append((batch.column("doc_id").take(pa.array(np.arange(batch.num_rows))), ids, starts))
            held += len(ids)
            if held >= block_tokens:
                yield from pack(block, first)
                first, block, held = first + held, [], 0
        if block:
            yield from pack(block, first)

    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(
        run, PIECE.format(id=kind))
