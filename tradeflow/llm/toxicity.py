"""Toxicity by compression: is a text's wording shorter with a toxic or an ordinary dictionary?

Two zstandard dictionaries are trained, one on toxic wording and one on ordinary wording.  Every
word of a text is a window that is compressed with both; the difference in length says which
dictionary knows it.  A fixed line stands after each window, since zstandard leaves very short
inputs uncompressed; both dictionaries hold it, so it costs both the same.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.llm.arrays import distinct, lower_ascii, parts, span_hashes, text_bytes, words_in
from tradeflow.llm.quality import BoostedTrees

ROWS_PER_LABEL = 2_000
LONGEST_TEXT = 1 << 16
CARRIER = b"\n0123456789ABCDEFGHIJKLMNOPQRSTUV\n"
BEGINNINGS = range(5, 12)
LEAST_TEXTS, LEAST_RATIO = 5, 10.0
PIECE = 48
TOXIC_BYTES, ORDINARY_BYTES = 12 << 10, 64 << 10
SAVED = (2, 3, 4, 5, 6, 7)
FINDER = zstandard.ZstdCompressionParameters(
    min_match=3, strategy=zstandard.STRATEGY_LAZY, window_log=14, hash_log=12, chain_log=12, search_log=4,
    target_length=32, write_content_size=0, write_checksum=0, write_dict_id=0)


@dataclass
class Words:
    """The distinct windows of some texts, and which window each word of each text is."""

    windows: list[bytes]
    of_word: np.ndarray
    row: np.ndarray
    rows: int

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        """Words are runs of letters, in lower case for A-Z; all else separates them."""
        data, starts = text_bytes(texts)
        data = lower_ascii(data)
        data = np.where(((data >= 97) & (data <= 122)) | (data >= 128), data, 32).astype(np.uint8)
        begins, ends, row = words_in(data, starts)
        _, first, of_word = np.unique(span_hashes(data, begins, ends), return_index=True, return_inverse=True)
        held = data.tobytes()
        windows = [b" " + held[a:b] + b" " for a, b in zip(
            begins[first].tolist(), ends[first].tolist(), strict=True)]
        return cls(windows, of_word, row, len(texts))

    def per_row(self, values: np.ndarray) -> np.ndarray:
        """The sum over each text's words of a value that each window has."""
        return np.bincount(self.row, weights=values[self.of_word], minlength=self.rows)


def lengths(compressor: zstandard.ZstdCompressor, windows: list[bytes]) -> np.ndarray:
    """The compressed length of each window with the carrier line after it."""
    if not windows:
        return np.empty(0, np.int64)
    sizes = np.fromiter(map(len, windows), np.uint64, len(windows)) + np.uint64(len(CARRIER))
    places = np.column_stack([np.cumsum(sizes) - sizes, sizes]).astype(np.uint64)
    held = zstandard.BufferWithSegments(CARRIER.join([*windows, b""]), places.tobytes())
    found = compressor.multi_compress_to_buffer(held, threads=1)
    return np.fromiter((len(found[i]) for i in range(len(found))), np.int64, len(found))


@lru_cache(maxsize=4)
def compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    return zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(dictionary), compression_params=FINDER)


@dataclass
class ToxicityModel:
    """Both dictionaries, and trees that hold the thresholds for a text's differences in length."""

    toxic: bytes
    ordinary: bytes
    thresholds: BoostedTrees | None = None

    def tallies(self, words: Words) -> np.ndarray:
        """How many words, and which share, the toxic dictionary shortens by each of ``SAVED`` bytes."""
        saved = (lengths(compressor(self.ordinary), words.windows)
                 - lengths(compressor(self.toxic), words.windows))
        count = np.bincount(words.row, minlength=words.rows)[:, None]
        hits = np.column_stack([words.per_row((saved >= n).astype(float)) for n in SAVED])
        return np.hstack([hits, hits / np.maximum(count, 1), count]).astype(np.float32)

    def predict(self, texts: pa.Array) -> np.ndarray:
        return self.thresholds.predict(self.tallies(Words.of(texts)))


def toxic_wording(words: Words, toxic: np.ndarray) -> np.ndarray:
    """Which windows begin as words do that toxic texts favour; ``toxic`` marks the texts.

    Words of one stem differ in their endings, so what counts are beginnings of each length in
    ``BEGINNINGS``: at least ``LEAST_TEXTS`` toxic texts hold it, and ``LEAST_RATIO`` times as large a
    share of them as of others.  All other wording says nothing, and would fill the toxic dictionary.
    """
    longest = BEGINNINGS[-1]
    begins = np.array([w[:longest] for w in words.windows], f"S{longest}")
    order = begins.argsort()
    letters = begins[order].view(np.uint8).reshape(-1, longest)
    pairs = distinct(words.of_word.astype(np.int64) * words.rows + words.row)
    window, row = pairs // words.rows, pairs % words.rows
    found = np.zeros(len(begins), bool)
    for length in BEGINNINGS:
        group, whole = np.empty(len(begins), np.int64), np.empty(len(begins), bool)
        group[order] = np.append(0, np.cumsum((letters[1:, :length] != letters[:-1, :length]).any(1)))
        whole[order] = letters[:, length - 1] > 0
        held = distinct((group[window] * words.rows + row)[whole[window]])
        beginning, bad = held // words.rows, toxic[held % words.rows]
        in_toxic = np.bincount(beginning[bad], minlength=len(begins))
        in_rest = np.bincount(beginning[~bad], minlength=len(begins))
        favoured = (in_toxic >= LEAST_TEXTS) & (in_toxic / toxic.sum() > LEAST_RATIO * in_rest / (~toxic).sum())
        found |= favoured[group] & whole
    return found


def train_dictionary(size: int, windows: list[bytes]) -> bytes:
    """A dictionary of the pieces that the windows share most, with the carrier line at its end."""
    return zstandard.train_dictionary(size, windows, k=PIECE, d=6).as_bytes() + CARRIER


def fit_toxicity(texts: pa.Array, toxic: np.ndarray) -> ToxicityModel | None:
    """Train on texts and their marks; None if they show no wording of toxic texts.

    The toxic dictionary is trained on every use of toxic wording in toxic texts, the ordinary one
    on every different word of the other texts.
    """
    words = Words.of(texts)
    if not words.windows or not toxic.any() or toxic.all():
        return None
    own = toxic[words.row] & toxic_wording(words, toxic)[words.of_word]
    bad = [words.windows[w] for w in words.of_word[own]]
    plain = [words.windows[w] for w in distinct(words.of_word[~toxic[words.row]])]
    try:
        model = ToxicityModel(train_dictionary(TOXIC_BYTES, bad), train_dictionary(ORDINARY_BYTES, plain))
    except zstandard.ZstdError:
        # There are too few words to train a dictionary.
        return None
    model.thresholds = BoostedTrees.fit(model.tallies(words), toxic.astype(float))
    return model


def train_toxicity(docs: DataFrame, labels: DataFrame, rows: int = ROWS_PER_LABEL,
                   longest: int = LONGEST_TEXT) -> ToxicityModel | None:
    """Learn from ``docs`` (doc_id, text) whose ``labels`` (doc_id, toxic) are 0 or 1.

    At most ``rows`` documents of each label are used, those with the smallest hash of their
    doc_id, and of those only texts of at most ``longest`` bytes.  Null labels, ids and texts are
    ignored; repeated rows count each time.  None if nothing can be learned, as from empty tables.
    """
    known = labels.where("toxic IN (0, 1) AND doc_id IS NOT NULL").select("doc_id", F.col("toxic").cast("int"))
    chosen = None
    for label in (0, 1):
        few = known.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
        chosen = few if chosen is None else chosen.union(few)
    found = docs.select("doc_id", F.col("text").cast("string").alias("text")).where(
        F.octet_length("text") <= longest).join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "toxic").toArrow().sort_by("doc_id")
    texts = pa.chunked_array(found["text"]).combine_chunks() if found.num_rows else pa.array([], pa.string())
    return fit_toxicity(texts, found["toxic"].to_numpy() == 1)


def toxicity(spark: SparkSession, model: ToxicityModel | None, text: str = "text") -> Column:
    """The probability that a text is toxic; 0 for a null text or one without words, and without a model."""
    if model is None:
        return F.lit(0.0)
    held = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        found = [held.value.predict(texts.slice(*part)) for part in parts(texts)]
        return pa.array(np.concatenate(found) if found else np.empty(0))

    plain = F.col(text).cast("string")
    return F.when(F.coalesce(plain.rlike(r"[A-Za-z\x{80}-\x{10FFFF}]"), F.lit(False)), score(plain)).otherwise(0.0)
