"""Language-model scores by logistic context mixing, beside those of plain word counts.

Each bit of a text is predicted from the bytes before it.  For contexts of one to five bytes, tables
say how often which byte followed in the training texts, and so how often each of its bits was one.
They grow with the number of different sequences of six bytes; every process that scores holds them,
at 16 bytes for each sequence and context size.  The contexts' predictions are
combined in the logistic domain with weights that a gate selects; the weights are learned online,
from bits that are taken out of the counts first, as if they had not been seen.  A last table
refines the mixed probability by how often such predictions came true.

The counts cover all training texts.  They are gathered as byte sequences with their numbers,
which repeat so much that a text's length hardly matters to what is shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeflow.llm.arrays import bounded, lower_ascii, span_hashes, text_bytes
from tradeflow.session import cut_lineage

ORDERS = 5
WORD_BITS = 20
CACHE_BITS = 20
SEQUENCES_PER_TASK = 1 << 17
STEPS = 24
SPACE, END, PAD = 32, 255, 254
END_KEY = 0
TALLIED = 1 << 20
COUNTED_BYTES = 2 << 20
SCORED_BYTES = 1 << 20
PORTION = 1 << 14


def plain_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Texts as ``word word END``, in lower case for A-Z, and where each one's bytes start.

    One space stands after each word.  ``ORDERS`` padding bytes stand before the first text and
    after every text; neither they nor ``END`` occur in UTF-8.
    """
    tail = bytes([SPACE, END] + [PAD] * ORDERS)
    data, starts = text_bytes(pc.binary_join_element_wise(
        texts.fill_null("").cast(pa.binary()), pa.scalar(tail, pa.binary()), pa.scalar(b"", pa.binary())))
    data = lower_ascii(np.concatenate([np.full(ORDERS, PAD, np.uint8), data]))
    space = (data == SPACE) | ((data >= 9) & (data <= 13))
    kept = ~space
    kept[1:] |= space[1:] & ~space[:-1] & (data[:-1] != PAD)
    data = np.where(space, SPACE, data).astype(np.uint8)[kept]
    return data, np.concatenate([[0], np.cumsum(kept)])[starts + ORDERS]


def sequences(data: np.ndarray) -> np.ndarray:
    """The byte at every place and the ``ORDERS`` before it, as one number (the byte is lowest)."""
    found = np.zeros(len(data), np.uint64)
    for back in range(ORDERS + 1):
        found[back:] |= data[:len(data) - back].astype(np.uint64) << np.uint64(8 * back)
    return found


def word_keys(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 63-bit key for each word, and the place of the space after it."""
    ends = np.flatnonzero(data == SPACE)
    begins = np.flatnonzero((data[1:] < PAD) & (data[1:] != SPACE) & ((data[:-1] == SPACE) | (data[:-1] == PAD))) + 1
    return (span_hashes(data, begins, ends) >> np.uint64(1)).astype(np.int64) | 1, ends


class Tally:
    """Counts of keys, merged whenever many are pending."""

    def __init__(self) -> None:
        self.keys, self.counts, self.pending = [], [], 0

    def add(self, keys: np.ndarray) -> None:
        if not len(keys):
            return
        keys, counts = np.unique(keys, return_counts=True)
        self.keys.append(keys)
        self.counts.append(counts)
        self.pending += len(keys)
        if self.pending > TALLIED:
            self.merge()

    def merge(self) -> tuple[np.ndarray, np.ndarray]:
        if not self.keys:
            return np.empty(0, np.int64), np.empty(0, np.int64)
        keys, counts = np.concatenate(self.keys), np.concatenate(self.counts)
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        self.keys, self.counts, self.pending = [keys[first]], [np.add.reduceat(counts[order], first)], 0
        return self.keys[0], self.counts[0]


def count_corpus(docs: DataFrame) -> DataFrame:
    """How often each word (``word`` true) and each byte sequence occurs in ``docs``: ``key``, ``times``."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, grams, ends = Tally(), Tally(), 0
        for batch in bounded(batches, most=COUNTED_BYTES):
            data, _ = plain_bytes(batch.column("text"))
            words.add(word_keys(data)[0])
            grams.add(sequences(data)[data != PAD].astype(np.int64))
            ends += batch.num_rows
            for is_word, tally in ((True, words), (False, grams)):
                if tally.keys and len(tally.keys[0]) > 2 * TALLIED:
                    yield from told(is_word, *tally.merge())
                    tally.__init__()
        yield from told(True, np.array([END_KEY]), np.array([ends]))
        yield from told(True, *words.merge())
        yield from told(False, *grams.merge())

    def told(word: bool, keys: np.ndarray, times: np.ndarray) -> Iterator[pa.RecordBatch]:
        for at in range(0, len(keys), 1 << 19):
            part = keys[at:at + (1 << 19)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(part), word)), pa.array(part), pa.array(times[at:at + (1 << 19)])],
                ["word", "key", "times"])

    texts = docs.select(F.col("text").cast("string").alias("text"))
    found = texts.mapInArrow(run, "word boolean, key long, times long")
    return found.groupBy("word", "key").agg(F.sum("times").alias("times")).where("times > 0")


def bits_of(keys: np.ndarray) -> np.ndarray:
    """The eight bits of each sequence's last byte, highest first."""
    return (keys[:, None] >> np.arange(7, -1, -1).astype(np.uint64) & np.uint64(1)).astype(np.int64)


def pressed(array: np.ndarray) -> tuple[bytes, str]:
    """An array as it is sent to executors."""
    return zstandard.compress(array.tobytes(), 1), array.dtype.str


def unpressed(held: tuple[bytes, str]) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(held[0]), held[1])


@dataclass
class ContextCounts:
    """Which bytes followed each context how often, from all distinct sequences in order.

    Whatever the first bits of a byte are, the bytes that go on with a 0 and those that go on with a 1
    are neighbours in that order.  Running totals therefore give the counts of every bit.
    """

    keys: np.ndarray
    times: np.ndarray

    @cached_property
    def levels(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """For contexts of one byte and more: their sequences in order, and the running totals before each."""
        keys, times, found = self.keys, self.times, []
        for size in range(ORDERS, 0, -1):
            keys = keys & np.uint64((1 << 8 * (size + 1)) - 1)
            order = np.argsort(keys, kind="stable")
            keys = keys[order]
            first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
            keys, times = keys[first], np.add.reduceat(times[order], first) if len(first) else times
            found.append((keys, np.concatenate([[0], np.cumsum(times)])))
        return found[::-1]

    def find(self, sequences: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Zeros and ones seen at each bit of the last byte after contexts of every size."""
        zeros, ones = np.zeros((2, len(sequences), 8, ORDERS), np.float32)
        bits = bits_of(sequences) == 1
        for n, (keys, totals) in enumerate(self.levels):
            own = sequences & np.uint64((1 << 8 * (n + 2)) - 1)
            start = own & ~np.uint64(255)
            low, high = (totals[np.searchsorted(keys, start + np.uint64(more))] for more in (0, 256))
            known = np.flatnonzero(low < high)
            own, start, low, high, bit = own[known], start[known], low[known], high[known], bits[known]
            for place in range(8):
                start = start | np.where(bit[:, place - 1], np.uint64(256 >> place), np.uint64(0)) if place else start
                middle = totals[np.searchsorted(keys, start + np.uint64(128 >> place))]
                zeros[known, place, n], ones[known, place, n] = middle - low, high - middle
                low, high = np.where(bit[:, place], middle, low), np.where(bit[:, place], high, middle)
        return zeros, ones

    def __getstate__(self) -> dict:
        return {"keys": pressed(self.keys), "times": pressed(self.times)}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update({k: unpressed(v) for k, v in state.items()})


@dataclass
class Mixer:
    """Zeros and ones per context, the gates' weights, and the refining table."""

    counts: ContextCounts
    weights: np.ndarray = field(default_factory=lambda: np.full((24 * (ORDERS + 1), ORDERS), 1.2 / ORDERS))
    refined: np.ndarray = field(default_factory=lambda: np.zeros((8 * STEPS, 2)))

    def inputs(self, keys: np.ndarray, left_out: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Stretched predictions, gates and bits; ``left_out`` is taken from the counts of each bit."""
        bits = bits_of(keys)
        zeros, ones = self.counts.find(keys)
        one = bits[:, :, None] == 1
        right, wrong = np.maximum(np.where(one, ones, zeros) - np.float32(left_out), 0), np.where(one, zeros, ones)
        total = right + wrong
        known = (total > 0).sum(2)
        longest = np.take_along_axis(total, np.maximum(known - 1, 0)[:, :, None], 2)[:, :, 0]
        gates = (np.arange(8) * (ORDERS + 1) + known) * 3 + (longest > 2) + (longest > 20)
        sure = np.log((right + np.float32(0.03)) / (wrong + np.float32(0.03)))
        return np.where(one, sure, -sure), gates, bits

    def mixed(self, stretched: np.ndarray, gates: np.ndarray) -> np.ndarray:
        return np.clip((stretched * self.weights[gates]).sum(-1), -12, 12)

    def cells(self, total: np.ndarray) -> np.ndarray:
        return np.arange(8) * STEPS + ((total + 12) * (STEPS / 24.001)).astype(np.int64)

    def learn(self, keys: np.ndarray, times: np.ndarray, rate: float = 0.05) -> None:
        """Move the weights after each group of sequences, in proportion to the errors."""
        for at in range(0, len(keys), 1024):
            part = slice(at, at + 1024)
            x, gates, bits = self.inputs(keys[part], 1)
            wrong = bits - 1 / (1 + np.exp(-self.mixed(x, gates)))
            much = np.broadcast_to(times[part, None], bits.shape).astype(float)
            size = np.bincount(gates.ravel(), much.ravel(), len(self.weights)) + 1
            for n in range(ORDERS):
                step = np.bincount(gates.ravel(), (much * wrong * x[..., n]).ravel(), len(self.weights))
                self.weights[:, n] += rate * step / size

    def outcomes(self, keys: np.ndarray, times: np.ndarray) -> np.ndarray:
        """Zeros and ones that followed predictions of each strength, for the refining table."""
        found = np.zeros((8 * STEPS, 2))
        for at in range(0, len(keys), PORTION):
            x, gates, bits = self.inputs(keys[at:at + PORTION], 1)
            cells = self.cells(self.mixed(x, gates))
            much = np.broadcast_to(times[at:at + PORTION, None], bits.shape)
            found += np.bincount((2 * cells + bits).ravel(), much.ravel(), 16 * STEPS).reshape(-1, 2)
        return found

    def log10_probability(self, keys: np.ndarray) -> np.ndarray:
        """Of each sequence's last byte after those before it."""
        result = np.empty(len(keys))
        for at in range(0, len(keys), PORTION):
            x, gates, bits = self.inputs(keys[at:at + PORTION], 0)
            total = self.mixed(x, gates)
            one = 1 / (1 + np.exp(-total))
            zeros, ones = self.refined[self.cells(total)].transpose(2, 0, 1)
            one = (one + (ones + 20 * one) / (zeros + ones + 20)) / 2
            result[at:at + PORTION] = np.log10(np.where(bits == 1, one, 1 - one)).sum(1)
        return result


@dataclass
class LanguageScorer:
    """What scoring needs: the mixer, the commonest word of each slot, and the corpus totals."""

    mixer: Mixer
    word_key: np.ndarray
    word_value: np.ndarray
    tokens: int
    distinct: int

    def __post_init__(self) -> None:
        self.cached = np.zeros(1 << CACHE_BITS, np.uint64), np.zeros(1 << CACHE_BITS)

    def __getstate__(self) -> dict:
        words = {"word_key": pressed(self.word_key), "word_value": pressed(self.word_value)}
        return {k: v for k, v in self.__dict__.items() if k != "cached"} | words

    def __setstate__(self, state: dict) -> None:
        words = {k: unpressed(state[k]) for k in ("word_key", "word_value")}
        self.__dict__.update(state | words)
        self.__post_init__()

    def bytes_scores(self, keys: np.ndarray) -> np.ndarray:
        """As the mixer's; the last score of each sequence is kept, since few kinds make up a text."""
        known, value = self.cached
        slot = (keys * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - CACHE_BITS)).astype(np.int64)
        result = value[slot]
        new = np.flatnonzero(known[slot] != keys)
        if len(new):
            some, place = np.unique(keys[new], return_inverse=True)
            found = self.mixer.log10_probability(some)
            result[new] = found[place]
            known[slot[new]], value[slot[new]] = keys[new], found[place]
        return result


def fit(docs: DataFrame) -> tuple[LanguageScorer, DataFrame]:
    """Learn from all of ``docs`` (text); also returns the stored count of every word."""
    counts = cut_lineage(count_corpus(docs))
    words, grams = counts.where("word").select("key", "times"), counts.where("NOT word").select("key", "times")

    held = grams.toArrow().sort_by("key")
    mixer = Mixer(ContextCounts(held["key"].to_numpy().astype(np.uint64), held["times"].to_numpy()))
    shares = -(-held.num_rows // SEQUENCES_PER_TASK) or 1

    def trained(task: Callable[[Mixer, Iterator[tuple[np.ndarray, np.ndarray]]], np.ndarray]) -> list[np.ndarray]:
        """Run ``task`` on shares of the sequences and their numbers, which it reads bit by bit."""
        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            read = ((b.column("key").to_numpy().astype(np.uint64), b.column("times").to_numpy()) for b in batches)
            yield pa.RecordBatch.from_pydict({"found": [task(sent.value, read).ravel()]})

        sent = docs.sparkSession.sparkContext.broadcast(mixer)
        # In an order that mixes all kinds of sequences and is the same in every run.
        mixed = grams.repartition(shares, "key").sortWithinPartitions(F.xxhash64("key"), "key")
        rows = mixed.mapInArrow(run, "found array<double>").toArrow()
        sent.destroy()
        return [np.array(r) for r in rows["found"].to_pylist()]

    def weights(sent: Mixer, read: Iterator[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        own = Mixer(sent.counts)
        for part in read:
            own.learn(*part)
        return own.weights

    def outcomes(sent: Mixer, read: Iterator[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        return sum((sent.outcomes(*part) for part in read), np.zeros((8 * STEPS, 2)))

    if held.num_rows:
        mixer.weights = np.mean(trained(weights), axis=0).reshape(mixer.weights.shape)
        mixer.refined = np.sum(trained(outcomes), axis=0).reshape(mixer.refined.shape)

    common = words.groupBy(F.shiftright("key", 63 - WORD_BITS).alias("slot")).agg(
        F.max(F.struct("times", "key")).alias("top")).select("slot", "top.*").toArrow()
    key, value = np.full(1 << WORD_BITS, -1), np.zeros(1 << WORD_BITS)
    key[common["slot"].to_numpy()] = common["key"].to_numpy()
    value[common["slot"].to_numpy()] = np.log10(common["times"].to_numpy() + 0.1)
    total = words.agg(F.coalesce(F.sum("times"), F.lit(0)), F.count("*")).first()
    return LanguageScorer(mixer, key, value, *total), words


def score(docs: DataFrame, scorer: LanguageScorer, words: DataFrame) -> DataFrame:
    """Score every row of ``docs`` (doc_id, text) by both models.

    Returns doc_id, ``n_tokens`` (words and one end), ``n_known`` (those in the training texts),
    ``train_tokens``, ``base_score`` (log10 probability by smoothed word counts), ``score`` (log10
    probability by context mixing) and ``bits_per_byte``.  A null text is an empty one, which has
    the end alone.  Repeated rows and null ids stay; other columns are ignored.

    The commonest word of each slot is looked up in the task.  Other words are joined to the stored
    counts, so no vocabulary has to fit into memory.
    """
    held = docs.sparkSession.sparkContext.broadcast(scorer)
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, row = held.value, TaskContext.get().partitionId() << 33
        for batch in bounded(batches, most=SCORED_BYTES):
            data, starts = plain_bytes(batch.column("text"))
            rows, starts = batch.num_rows, starts[:-1]
            real = data != PAD
            value = np.zeros(len(data))
            value[real] = model.bytes_scores(sequences(data)[real])
            keys, ends = word_keys(data)
            owner = np.searchsorted(starts, ends, side="right") - 1
            slot = keys >> (63 - WORD_BITS)
            common = model.word_key[slot] == keys
            log_count = np.bincount(owner[common], model.word_value[slot[common]], rows)
            size = np.add.reduceat(real.astype(np.int64), starts)
            # Rows of texts carry the results so far; rows of rare words wait for their counts.
            order = np.lexsort((keys[~common], owner[~common]))
            rare, whose = keys[~common][order], owner[~common][order]
            first = np.flatnonzero(np.append(True, (np.diff(rare) != 0) | (np.diff(whose) != 0))) if len(rare) else order
            many = np.diff(np.append(first, len(rare)))
            more, none = len(first), np.zeros(len(first))
            yield pa.RecordBatch.from_arrays([
                pa.array(np.concatenate([row + np.arange(rows), row + whose[first]])),
                pa.array(np.concatenate([-1 - row - np.arange(rows), rare[first]])),
                pa.array(np.concatenate([np.zeros(rows, np.int64), many])),
                pa.concat_arrays([batch.column("doc_id"), pa.nulls(more, batch.column("doc_id").type)]),
                pa.array(np.concatenate([np.bincount(owner, minlength=rows) + 1, none.astype(np.int64)])),
                pa.array(np.concatenate([np.bincount(owner[common], minlength=rows), none.astype(np.int64)])),
                pa.array(np.concatenate([log_count, none])),
                pa.array(np.concatenate([np.add.reduceat(value, starts), none])),
                pa.array(np.concatenate([size, none.astype(np.int64)]))],
                ["row", "key", "many", "doc_id", "n_tokens", "n_known", "log_count", "score", "size"])
            row += rows

    found = docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(
        run, f"row long, key long, many long, doc_id {kind}, n_tokens long, n_known long, log_count double, "
             "score double, size long")
    times = F.coalesce("times", F.lit(0))
    ends = words.where(F.col("key") == END_KEY).agg(F.coalesce(F.sum("times"), F.lit(0))).first()[0]
    joined = found.join(words, "key", "left").groupBy("row").agg(
        F.max("doc_id").alias("doc_id"), F.sum("n_tokens").alias("n_tokens"),
        F.sum(F.col("n_known") + F.when(times > 0, F.col("many")).otherwise(0)).alias("n_known"),
        F.sum(F.col("log_count") + F.col("many") * F.log10(times + 0.1)).alias("log_count"),
        F.sum("score").alias("score"), F.sum("size").alias("size"))
    space = F.log10(F.lit(scorer.tokens + 0.1 * (scorer.distinct + 1)))
    return joined.select(
        "doc_id", "n_tokens", (F.col("n_known") + int(ends > 0)).alias("n_known"),
        F.lit(scorer.tokens).cast("long").alias("train_tokens"),
        (F.col("log_count") + float(np.log10(ends + 0.1)) - F.col("n_tokens") * space).alias("base_score"), "score",
        (-F.col("score") / np.log10(2) / F.col("size")).alias("bits_per_byte"))
