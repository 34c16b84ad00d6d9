"""Text quality by histogram gradient-boosted trees over statistics of whole documents."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.llm.arrays import lower_ascii, parts, span_hashes, text_bytes, words_in

TRAINING_ROWS = 20_000
BINS = 64
SYMBOLS = b"!#$%&*+/<=>@[\\]^_`{|}~"
STATISTICS = ["log_bytes", "log_words", "upper", "digit", "symbol", "punctuation", "newline", "wide",
              "word_length", "symbol_words", "same_as_previous", "same_as_second_previous",
              "distinct_words", "distinct_pairs", "short_words", "long_words"]


def _is(chars: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[np.frombuffer(chars, np.uint8)] = True
    return table


UPPER, DIGIT, SYMBOL = _is(bytes(range(65, 91))), _is(b"0123456789"), _is(SYMBOLS)
PUNCTUATION, NEWLINE, WIDE = _is(b".,;:?'\"()-"), _is(b"\n"), _is(bytes(range(128, 256)))


def text_statistics(texts: pa.Array) -> np.ndarray:
    """One row of ``STATISTICS`` per text; shares are of bytes or of words, 0 for an empty text."""
    data, starts = text_bytes(texts)
    rows, size = len(texts), np.diff(starts)
    begins, ends, row = words_in(data, starts)
    words = np.bincount(row, minlength=rows)

    def per_byte(table: np.ndarray) -> np.ndarray:
        seen = np.concatenate([[0], np.cumsum(table[data], dtype=np.int64)])
        return (seen[starts[1:]] - seen[starts[:-1]]) / np.maximum(size, 1)

    def per_word(flags: np.ndarray) -> np.ndarray:
        return np.bincount(row, weights=flags, minlength=rows) / np.maximum(words, 1)

    def distinct(hashes: np.ndarray) -> np.ndarray:
        keys = np.sort(row.astype(np.uint64) << np.uint64(40) | hashes >> np.uint64(24))
        first = np.ones(len(keys), bool)
        first[1:] = keys[1:] != keys[:-1]
        count = np.bincount((keys[first] >> np.uint64(40)).astype(np.int64), minlength=rows)
        return count / np.maximum(words, 1)

    hashes, length = span_hashes(lower_ascii(data), begins, ends), ends - begins

    def same_as(back: int) -> np.ndarray:
        same = np.zeros(len(row), bool)
        same[back:] = (hashes[back:] == hashes[:-back]) & (row[back:] == row[:-back])
        return same

    # The first word of a text is paired with nothing, whatever text stands before it in the batch.
    pairs = hashes * np.uint64(3)
    pairs[1:] += np.where(row[1:] == row[:-1], hashes[:-1], np.uint64(0))
    return np.column_stack([
        np.log1p(size), np.log1p(words), *map(per_byte, (UPPER, DIGIT, SYMBOL, PUNCTUATION, NEWLINE, WIDE)),
        per_word(length), per_word(SYMBOL[data[ends - 1]] if len(ends) else length),
        per_word(same_as(1)), per_word(same_as(2)), distinct(hashes), distinct(pairs),
        per_word(length <= 2), per_word(length >= 12)]).astype(np.float32)


@dataclass
class BoostedTrees:
    """Full binary trees of one depth, flattened: a node's children are 2n+1 and 2n+2."""

    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    base: float

    @classmethod
    def fit(cls, x: np.ndarray, y: np.ndarray, trees: int = 60, depth: int = 4, rate: float = 0.15,
            smoothing: float = 5.0) -> BoostedTrees:
        """Fit 0/1 labels by logistic loss; splits are chosen from histograms of binned values."""
        cuts = [np.unique(np.quantile(c, np.linspace(0, 1, BINS + 1)[1:-1])) for c in x.T]
        binned = np.column_stack([np.searchsorted(c, v) for c, v in zip(cuts, x.T, strict=True)])
        width = x.shape[1] * BINS
        places = binned + np.arange(x.shape[1]) * BINS
        inner, share = 2 ** depth - 1, (y.sum() + 1) / (len(y) + 2)
        model = cls(np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf, np.float32),
                    np.zeros((trees, inner + 1)), float(np.log(share / (1 - share))))
        raw = np.full(len(y), model.base)
        for t in range(trees):
            p = 1 / (1 + np.exp(-raw))
            slope, weight, node = y - p, p * (1 - p), np.zeros(len(y), np.int64)
            for level in range(depth):
                first, count = 2 ** level - 1, 2 ** level
                at = ((node - first)[:, None] * width + places).ravel()
                sums = [np.bincount(at, np.repeat(v, x.shape[1]), count * width)
                        .reshape(count, x.shape[1], BINS).cumsum(2) for v in (slope, weight)]
                gain = 0
                for s, w in ((sums[0], sums[1]), (sums[0][..., -1:] - sums[0], sums[1][..., -1:] - sums[1])):
                    gain = gain + s * s / (w + smoothing)
                gain = gain - sums[0][..., -1:] ** 2 / (sums[1][..., -1:] + smoothing)
                best = gain.reshape(count, -1).argmax(1)
                for n, (f, b) in enumerate(zip(best // BINS, best % BINS, strict=True)):
                    if gain[n, f, b] > 1e-6 and b < len(cuts[f]):
                        model.feature[t, first + n], model.threshold[t, first + n] = f, cuts[f][b]
                node = model._step(t, node, x)
            leaf = node - inner
            model.value[t] = rate * np.bincount(leaf, slope, inner + 1) / (
                np.bincount(leaf, weight, inner + 1) + smoothing)
            raw += model.value[t][leaf]
        return model

    def _step(self, tree: int, node: np.ndarray, x: np.ndarray) -> np.ndarray:
        right = x[np.arange(len(x)), self.feature[tree][node]] > self.threshold[tree][node]
        return 2 * node + 1 + right

    def predict(self, x: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row."""
        raw = np.full(len(x), self.base)
        for t in range(len(self.value)):
            node = np.zeros(len(x), np.int64)
            for _ in range(self.value.shape[1].bit_length() - 1):
                node = self._step(t, node, x)
            raw += self.value[t][node - self.feature.shape[1]]
        return 1 / (1 + np.exp(-raw))


def train_quality(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> BoostedTrees:
    """Learn from ``docs`` (doc_id, text) whose ``labels`` (doc_id, quality) are 0 or 1.

    At most ``rows`` labelled documents are used, those with the smallest hash of their doc_id;
    only their statistics reach the driver.  Null labels and ids are ignored.  Without any label
    every score is 0.5.
    """
    chosen = (labels.where("quality IN (0, 1) AND doc_id IS NOT NULL").select("doc_id", "quality")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))

    @F.arrow_udf("array<float>")
    def statistics(texts: pa.Array) -> pa.Array:
        found = [text_statistics(texts.slice(*part)) for part in parts(texts)]
        flat = np.concatenate(found) if found else np.empty((0, len(STATISTICS)), np.float32)
        ends = np.arange(len(flat) + 1, dtype=np.int32) * len(STATISTICS)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(flat.ravel()))

    known = docs.select("doc_id", F.col("text").cast("string").alias("text")).join(
        F.broadcast(chosen), "doc_id")
    found = known.select("quality", statistics("text").alias("x"), "doc_id").toPandas()
    if not len(found):
        found.loc[0] = [0.5, np.zeros(len(STATISTICS)), 0]
    found = found.sort_values(["doc_id", "quality"])
    return BoostedTrees.fit(np.stack(found["x"]), found["quality"].to_numpy(float))


def quality_score(spark: SparkSession, model: BoostedTrees, text: str = "text") -> Column:
    """The probability that a text is good; a null text scores like an empty one."""
    held = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        found = [held.value.predict(text_statistics(texts.slice(*part))) for part in parts(texts)]
        return pa.array(np.concatenate(found) if found else np.empty(0))

    return score(F.col(text).cast("string"))
