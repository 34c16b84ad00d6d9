"""Runnable corpus jobs: each takes (spark, folder of the tables) and returns a DataFrame."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.llm import (blend, decontaminate, language, mixing, packing, parsing, quality, ranking, reputation, simhash,
                           token_files, toxicity)
from tradeflow.llm.reputation import Rule
from tradeflow.session import checkpoint_root


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def word_tokenizer() -> str:
    """The lower-case word tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2048 ids."""
    pieces = packing.pack_documents(table(spark, folder, "documents"), word_tokenizer())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash and the group of near-duplicates that it belongs to."""
    return simhash.near_duplicates(table(spark, folder, "documents"), shingle=3, distance=2)


def tokenized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files, then read every document's ids back from them."""
    files = token_files.write_token_files(
        table(spark, folder, "documents"), word_tokenizer(),
        f"{checkpoint_root(spark)}/token-files-{uuid.uuid4().hex}")
    return token_files.read_token_files(files).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))


def remainder(parts: int) -> Column:
    """A fixed part of each document, from 0 to ``parts`` - 1, by the CRC-32 of its id's digits."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts, F.lit(-1))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality; a fifth of the labels is held out of training."""
    docs = table(spark, folder, "documents")
    model = quality.train_quality(docs, table(spark, folder, "labels").where(remainder(5) != 0))
    scored = docs.select("doc_id", (remainder(5) == 0).alias("held_out"),
                         quality.quality_score(spark, model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language; a third of the documents is held out of training."""
    docs = table(spark, folder, "documents")
    model = language.train_languages(docs.where(remainder(3) != 1))
    found = docs.select("doc_id", (remainder(3) == 1).alias("held_out"),
                        language.language(spark, model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity; a third of the labels is held out of training."""
    docs = table(spark, folder, "documents")
    model = toxicity.train_toxicity(docs, table(spark, folder, "labels").where(remainder(3) != 1))
    scored = docs.select("doc_id", (remainder(3) == 1).alias("held_out"),
                         toxicity.toxicity(spark, model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


URL_RULES = [Rule(True, "org", "/"), Rule(False, "example.org", "/es/"), Rule(False, "example.org", "/en/1"),
             Rule(True, "com", "/fr/"), Rule(False, "com", "/de/")]


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed, by rule or by the reputation of its host."""
    return reputation.judge_urls(table(spark, folder, "pages"), URL_RULES)


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint beside that of an edited copy, which should stay near."""
    return parsing.edited_fingerprints(table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark passages: one row for each document and passage."""
    found = decontaminate.passages_in(spark, table(spark, folder, "benchmark"))
    return table(spark, folder, "documents").select("doc_id", F.explode(found).alias("leak")).select("doc_id", "leak.*")


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's log-probability by two models; a tenth of the documents is held out."""
    docs = table(spark, folder, "documents")
    scored = mixing.score(docs, *mixing.fit(docs.where(remainder(10) != 0)))
    rest = [c for c in scored.columns if c != "doc_id"]
    return scored.select("doc_id", (remainder(10) == 0).alias("held_out"), *rest)


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document go into a mix half as large again, with weights by source."""
    return blend.mix_sources(table(spark, folder, "documents"), weights=(5, 2, 1), share=1.5, most=2)


def documents_for_items(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that fit each benchmark item best."""
    return ranking.search(table(spark, folder, "documents"), table(spark, folder, "benchmark"), top=10)
