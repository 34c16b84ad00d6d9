"""From raw documents to packed training sequences.

Each stage reads what the one before it kept.  The first four return the columns of ``documents``;
the last returns pieces of token ids and their places in the training sequences.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.llm import decontaminate, language, packing, quality, simhash
from tradeflow.llm.jobs import table, word_tokenizer
from tradeflow.session import checkpoint_root

LEAST_QUALITY = 0.3
LEAST_CERTAINTY = 0.5


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop what a model of the labelled documents takes for poor text."""
    model = quality.train_quality(docs, table(spark, folder, "labels"))
    return docs.where(quality.quality_score(spark, model) >= LEAST_QUALITY)


def documents_in_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop texts without letters and those whose language is in doubt."""
    found = language.language(spark, language.train_languages(docs))
    return docs.where((found["lang"] != language.UNKNOWN) & (found["score"] >= LEAST_CERTAINTY))


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.without_near_duplicates(docs, shingle=3, distance=2)


def documents_without_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark passage."""
    return docs.where(F.size(decontaminate.passages_in(spark, table(spark, folder, "benchmark"))) == 0)


def training_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the remaining documents' token ids into sequences of 2048."""
    return packing.pack_documents(docs, word_tokenizer())


STAGES = [
    ("quality", good_documents),
    ("language", documents_in_known_languages),
    ("near_duplicates", distinct_documents),
    ("decontamination", documents_without_leaks),
    ("packing", training_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``; stages in between are stored as Parquet."""
    place = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        stage(spark, docs, folder).write.parquet(f"{place}/{name}")
        docs = spark.read.parquet(f"{place}/{name}")
    return STAGES[-1][1](spark, docs, folder)
