"""Language identification by multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.llm.arrays import bounded, parts, text_points

DOCUMENTS_PER_LANGUAGE = 3_000
LONGEST = 3
BUCKET_BITS = 16
UNKNOWN = "und"


def gram_buckets(texts: pa.Array) -> tuple[list[np.ndarray], np.ndarray]:
    """Buckets of the 1- to 3-grams at every character of lower-cased texts, and row starts.

    Spaces stand after each text, so that no n-gram runs into the next one.
    """
    padded = pc.binary_join_element_wise(pc.utf8_lower(texts.fill_null("")), " " * (LONGEST - 1), "")
    points, starts = text_points(padded)
    found, gram = [], np.zeros(len(points), np.uint32)
    for n in range(LONGEST):
        gram = gram * np.uint32(0x9E3779B1) + np.concatenate([points[n:], np.full(n, 32, np.uint32)]) + np.uint32(1)
        spread = (gram ^ gram >> np.uint32(15)) * np.uint32(0x85EBCA6B)
        found.append((spread >> np.uint32(32 - BUCKET_BITS)).astype(np.int64) + (n << BUCKET_BITS))
    return found, starts


@dataclass
class LanguageModel:
    """Languages, and the log-probability of each bucket in each language."""

    languages: list[str]
    log_probability: np.ndarray

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The likeliest language's place and its posterior probability for each text."""
        found, starts = gram_buckets(texts)
        total = np.stack([sum(np.add.reduceat(row[grams], starts[:-1], dtype=np.float64) for grams in found)
                          for row in self.log_probability])
        best = total.argmax(0)
        return best, 1 / np.exp(total - total.max(0)).sum(0)


def train_languages(docs: DataFrame, most: int = DOCUMENTS_PER_LANGUAGE) -> LanguageModel:
    """Learn from ``docs`` (doc_id, text, lang).

    Of each language about ``most`` documents are used, chosen by a hash of their doc_id; their
    whole texts are counted.  Rows with a null text or language are ignored.
    """
    known = docs.where("text IS NOT NULL AND lang IS NOT NULL").select(
        "doc_id", F.col("text").cast("string").alias("text"), F.col("lang").cast("string").alias("lang"))
    sizes = {r.lang: r["count"] for r in known.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([UNKNOWN], np.zeros((1, LONGEST << BUCKET_BITS), np.float32))
    part = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    share = F.create_map(*[F.lit(x) for lang in languages for x in (lang, most / sizes[lang])])

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(languages), LONGEST << BUCKET_BITS), np.int64)
        place = {lang: i for i, lang in enumerate(languages)}
        for batch in bounded(batches):
            found, starts = gram_buckets(batch.column("text"))
            rows = np.array([place[lang] for lang in batch.column("lang").to_pylist()])
            for i in np.unique(rows):
                chosen = np.repeat(rows == i, np.diff(starts))
                for grams in found:
                    total[i] += np.bincount(grams[chosen], minlength=total.shape[1])
        place, bucket = np.nonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(bucket), pa.array(total[place, bucket])],
                                         ["place", "bucket", "times"])

    # The sum has one row for each language and bucket at most, however many tasks counted.
    counted = (known.where(part < F.element_at(share, F.col("lang")))
               .mapInArrow(count, "place long, bucket long, times long")
               .groupBy("place", "bucket").agg(F.sum("times").alias("times")).toArrow())
    total = np.full((len(languages), LONGEST << BUCKET_BITS), 0.5)
    total[counted["place"].to_numpy(), counted["bucket"].to_numpy()] += counted["times"].to_numpy()
    each = total.reshape(len(languages), LONGEST, -1)
    return LanguageModel(languages, np.log(each / each.sum(2, keepdims=True)).reshape(total.shape).astype(np.float32))


def language(spark: SparkSession, model: LanguageModel, text: str = "text") -> Column:
    """A struct of ``lang`` and ``score`` (its posterior probability) for each text.

    A null text and a text without any letter are ``und`` with score 0.
    """
    held = spark.sparkContext.broadcast(model)

    @F.arrow_udf("lang string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        found = [held.value.predict(texts.slice(*part)) for part in parts(texts)]
        best = np.concatenate([f[0] for f in found]) if found else np.empty(0, np.int64)
        score = np.concatenate([f[1] for f in found]) if found else np.empty(0)
        return pa.StructArray.from_arrays(
            [pa.array(held.value.languages, pa.string()).take(pa.array(best)), pa.array(score)], ["lang", "score"])

    plain = F.col(text).cast("string")
    none = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
    return F.when(F.coalesce(plain.rlike(r"\p{L}"), F.lit(False)), predict(plain)).otherwise(none)
