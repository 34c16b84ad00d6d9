"""Near-duplicate documents by SimHash fingerprints that differ in few bits."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradeflow.llm.arrays import bounded
from tradeflow.llm.components import connected_components
from tradeflow.session import cut_lineage

SEED = 42
BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)
BYTE_PLACE = (np.arange(8) * 256).astype(np.int64)


def fingerprint_of(text: bytes, shingle: int) -> int:
    """SimHash of the lower-cased text's word shingles, as an unsigned 64-bit number.

    A text with fewer words than a shingle is one shingle; a text without words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    width = min(shingle, len(words))
    digest = xxhash.xxh64_digest
    hashes = b"".join([digest(line[a:b], SEED) for a, b in zip(
        starts[:len(words) - width + 1].tolist(), ends[width - 1:].tolist(), strict=True)])
    places = np.frombuffer(hashes, np.uint8).reshape(-1, 8) + BYTE_PLACE
    ones = np.bincount(places.ravel(), minlength=2048).reshape(8, 256) @ BITS_OF_BYTE
    return int.from_bytes(np.packbits(2 * ones > len(places)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """``doc_id``, ``bits`` (the SimHash as a signed 64-bit number) and ``digest`` (a hash of the text) of every row."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches):
            found = [fingerprint_of(t or b"", shingle) for t in batch.column("text").to_pylist()]
            bits = pa.array(np.array(found, np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), bits, batch.column("digest")], ["doc_id", "bits", "digest"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"), F.xxhash64("text").alias("digest"))
    return texts.mapInArrow(run, f"doc_id {kind}, bits long, digest long")


def links(bits: DataFrame, distance: int) -> DataFrame:
    """Pairs of different fingerprints that join all those within ``distance`` bits.

    Two fingerprints within an even ``distance`` share a variant that is at most half as far from
    each.  Every fingerprint therefore emits all its variants within half the distance, and those
    that meet at one variant are within the distance of each other.  Neighbours in each meeting's
    sorted list are linked, which connects the same fingerprints as all pairs would.
    """
    masks = [sum(1 << i for i in places) for n in range(distance // 2 + 1)
             for places in combinations(range(64), n)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    variants = bits.select("bits", F.explode(F.array(*map(F.lit, signed))).alias("mask"))
    variants = variants.select("bits", F.col("bits").bitwiseXOR(F.col("mask")).alias("variant"))
    meeting = Window.partitionBy("variant").orderBy("bits")
    met = variants.select("bits", F.lag("bits").over(meeting).alias("other")).where("other IS NOT NULL")
    return met.distinct().where(F.bit_count(F.col("bits").bitwiseXOR(F.col("other"))) <= distance)


def fingerprint_groups(marked: DataFrame, distance: int) -> DataFrame:
    """For each fingerprint in ``marked``: its ``component``, ``first``, its smallest doc_id, and ``chosen``, that row."""
    row = F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "digest")
    distinct = cut_lineage(marked.groupBy("bits").agg(F.min("doc_id").alias("first"), F.min(row).alias("chosen")))
    linked = connected_components(links(distinct.select("bits"), distance))
    groups = distinct.join(linked.withColumnRenamed("node", "bits"), "bits", "left")
    return groups.select("bits", "first", "chosen", F.coalesce("component", "bits").alias("component"))


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 2) -> DataFrame:
    """Group ``docs`` (doc_id, text) whose fingerprints are linked through chains of near ones.

    Returns doc_id, ``fingerprint`` (16 hexadecimal digits) and ``component_id``, the smallest
    doc_id of the group, which is the row's own when nothing is near.  ``distance`` must be even.

    Documents with one fingerprint are reduced to one row before any are compared, so copies cost
    nothing.  A null text is an empty one; texts without words share fingerprint 0 and are linked.
    Repeated rows stay.  A null doc_id is kept and is never the smallest unless all are null.
    Other columns are ignored.  An empty table gives no rows.
    """
    if distance < 0 or distance % 2:
        raise ValueError("distance must be even and not negative")
    marked = cut_lineage(fingerprints(docs, shingle))
    groups = fingerprint_groups(marked, distance)
    smallest = groups.groupBy("component").agg(F.min("first").alias("component_id"))
    of_bits = groups.join(smallest, "component").select("bits", "component_id")
    return marked.join(of_bits, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def without_near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 2) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: that with the smallest doc_id.

    If several texts of the group have that doc_id, the one with the smallest hash stays; of repeated
    rows one does.  A null doc_id comes last.  Texts that are not near-duplicates all stay, whatever
    their doc_id.
    """
    if distance < 0 or distance % 2:
        raise ValueError("distance must be even and not negative")
    groups = fingerprint_groups(cut_lineage(fingerprints(docs, shingle)), distance)
    keys = ["__none", "__id", "__digest"]
    kept = groups.groupBy("component").agg(F.min("chosen").alias("row")).select(
        F.col("row.none").alias(keys[0]), F.hash("row.doc_id").alias(keys[1]), F.col("row.digest").alias(keys[2]),
        F.col("row.doc_id").alias("__kept"))
    keyed = docs.withColumns({keys[0]: F.col("doc_id").isNull(), keys[1]: F.hash("doc_id"), keys[2]: F.xxhash64("text")})
    found = keyed.join(kept, keys).where(F.col("doc_id").eqNullSafe(F.col("__kept")))
    # The join has brought equal rows together in order, so numbering them moves nothing again.
    copy = F.row_number().over(Window.partitionBy(*keys, "__kept").orderBy("__kept"))
    return found.withColumn("__copy", copy).where("__copy = 1").select(*docs.columns)
