"""Token files: one zstandard frame per document, with a seek table at the end.

A file is a sequence of independent zstandard frames, each holding one document's ids with its
own checksum.  Two skippable frames follow: the document ids (with a null mask and the bytes per
token id), and the seek table of the public seekable format (compressed and plain size of each
frame, then the number of frames, a flag byte and the magic number).  Any zstandard reader can
read the whole file; a reader of some documents seeks to their frames alone.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradeflow.llm.arrays import bounded
from tradeflow.llm.tokens import definition_of, encoder, with_end
from tradeflow.session import cut_lineage

SKIPPABLE = 0x184D2A5E
SEEK_MAGIC = 0x8F92EAB1


def store_of(uri: str) -> tuple[pafs.FileSystem, str]:
    """The file system and the path of a URI that Spark uses (``file:/a`` is ``file:///a``)."""
    return pafs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", uri))


class TokenFileWriter:
    """Writes documents one by one; the file is complete once :meth:`close` returns."""

    def __init__(self, file, width: int, level: int = 3):
        self.file, self.kind, self.width = file, np.dtype(f"<u{width}"), width
        self.compress = zstandard.ZstdCompressor(level=level, write_checksum=True).compress
        self.sizes: list[tuple[int, int]] = []
        self.doc_ids: list[int | None] = []

    def write(self, doc_id: int | None, ids: np.ndarray) -> None:
        plain = ids.astype(self.kind).tobytes()
        frame = self.compress(plain)
        self.file.write(frame)
        self.sizes.append((len(frame), len(plain)))
        self.doc_ids.append(doc_id)

    def close(self) -> None:
        known = np.array([i is not None for i in self.doc_ids], "u1")
        numbers = np.array([i or 0 for i in self.doc_ids], "<i8")
        self._skippable(bytes([self.width]) + known.tobytes() + numbers.tobytes())
        foot = np.array([len(self.sizes)], "<u4").tobytes() + b"\0" + np.array([SEEK_MAGIC], "<u4").tobytes()
        self._skippable(np.array(self.sizes, "<u4").tobytes() + foot)
        self.file.close()

    def _skippable(self, content: bytes) -> None:
        self.file.write(np.array([SKIPPABLE, len(content)], "<u4").tobytes() + content)


@dataclass
class TokenFile:
    """Reads chosen documents of a token file without decompressing the others."""

    file: object

    def __post_init__(self) -> None:
        end = self.file.size()
        count, magic = self._numbers(end - 9, 1)[0], self._numbers(end - 4, 1)[0]
        if magic != SEEK_MAGIC:
            raise ValueError("no seek table at the end of the token file")
        table = end - 9 - 8 * int(count)
        self.sizes = self._numbers(table, 2 * int(count)).reshape(-1, 2).astype(np.int64)
        self.starts = np.cumsum(self.sizes[:, 0]) - self.sizes[:, 0]
        names = self._read(int(self.sizes[:, 0].sum()) + 8, 1 + 9 * int(count))
        self.width = names[0]
        known = np.frombuffer(names, "u1", int(count), 1)
        numbers = np.frombuffer(names, "<i8", int(count), 1 + int(count)).tolist()
        self.doc_ids = [i if k else None for i, k in zip(numbers, known, strict=True)]
        self.decompress = zstandard.ZstdDecompressor().decompress

    def _read(self, at: int, size: int) -> bytes:
        self.file.seek(at)
        return self.file.read(size)

    def _numbers(self, at: int, count: int) -> np.ndarray:
        return np.frombuffer(self._read(at, 4 * count), "<u4")

    def ids(self, place: int) -> np.ndarray:
        """The ids of the document in this place; a damaged frame raises an error."""
        plain = self.decompress(self._read(int(self.starts[place]), int(self.sizes[place, 0])),
                                max_output_size=int(self.sizes[place, 1]))
        return np.frombuffer(plain, f"<u{self.width}").astype("<u4")


def write_token_files(docs: DataFrame, tokenizer_file: str, folder: str, end_id: int = 2) -> DataFrame:
    """Write the ids of ``docs`` (doc_id, text) in ascending doc_id order under ``folder``.

    Returns the manifest, one row per file in order: ``path``, ``documents``, ``tokens`` and
    ``start`` (ids in all files before it).  Only files in the manifest count: a task that runs
    twice writes under another name, and the manifest names the one whose task was accepted.
    ``folder`` must be reachable from all executors.

    A null text is an empty one, which has the end id alone.  Rows with a null doc_id come first;
    repeated rows are each written.  Other columns are ignored.  An empty table gives no files.
    """
    definition = docs.sparkSession.sparkContext.broadcast(definition_of(tokenizer_file))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder(definition.value)
        width = 2 if max(words.tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else 4
        writer, first, tokens = None, None, 0
        for batch in bounded(batches):
            if writer is None:
                path = f"{folder}/{uuid.uuid4().hex}.tokens"
                store, place = store_of(path)
                store.create_dir(place.rpartition("/")[0], recursive=True)
                writer = TokenFileWriter(store.open_output_stream(place), width)
                first = batch.column("doc_id")[0].as_py()
            ids, starts = with_end(*words.encode(batch.column("text")), end_id)
            for i, doc_id in enumerate(batch.column("doc_id").to_pylist()):
                writer.write(doc_id, ids[starts[i]:starts[i + 1]])
            tokens += len(ids)
        if writer is not None:
            writer.close()
            yield pa.RecordBatch.from_pylist([{
                "path": path, "first": first, "documents": len(writer.sizes), "tokens": tokens}],
                pa.schema([("path", pa.string()), ("first", pa.int64()),
                           ("documents", pa.int64()), ("tokens", pa.int64())]))

    ordered = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string").alias("text"))
    written = cut_lineage(
        ordered.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
        .mapInArrow(run, "path string, first long, documents long, tokens long"))
    before = Window.orderBy(F.asc_nulls_first("first")).rowsBetween(Window.unboundedPreceding, -1)
    return written.withColumn("start", F.coalesce(F.sum("tokens").over(before), F.lit(0)))


def read_token_files(manifest: DataFrame) -> DataFrame:
    """Every document of the files in ``manifest``: doc_id, ``start`` (ids before it) and ``ids``.

    ``ids`` are little-endian unsigned 32-bit.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for b in batches for r in b.to_pylist()):
            store, place = store_of(row["path"])
            with store.open_input_file(place) as file:
                held, start = TokenFile(file), row["start"]
                rows: list[tuple[int | None, int, bytes]] = []
                size = 0
                for i, doc_id in enumerate(held.doc_ids):
                    ids = held.ids(i)
                    rows.append((doc_id, start, ids.tobytes()))
                    start, size = start + len(ids), size + 4 * len(ids)
                    if size > 8 << 20 or i + 1 == len(held.doc_ids):
                        columns = [pa.array(c, t) for c, t in zip(
                            zip(*rows, strict=True), (pa.int64(), pa.int64(), pa.binary()), strict=True)]
                        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "ids"])
                        rows, size = [], 0

    files = manifest.select("path", "start")
    return files.repartition(max(1, files.count())).mapInArrow(run, "doc_id long, start long, ids binary")
