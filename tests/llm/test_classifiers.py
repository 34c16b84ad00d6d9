"""Quality, language and toxicity models on made-up corpora, by accuracy on rows not learned from."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tradeflow.llm import language, quality, toxicity

# Made up for the tests: two invented languages, junk in capitals, and invented insults.
SYLLABLES = {"aa": "ka lo mi ru ten sol", "bb": "schu brog unt wer zip öl"}
INSULTS = ["grumblewort", "fizzbrain", "snotling"]


@pytest.fixture(scope="module")
def corpus(spark):
    draw, rows = random.Random(5), []
    for i in range(900):
        lang = draw.choice(list(SYLLABLES))
        words = ["".join(draw.choices(SYLLABLES[lang].split(), k=draw.randint(1, 4)))
                 for _ in range(draw.randint(20, 200))]
        good, toxic = int(draw.random() < 0.7), int(draw.random() < 0.3)
        if toxic:
            for _ in range(4):
                words.insert(draw.randrange(len(words)), draw.choice(INSULTS))
        text = " ".join(words)
        rows.append((i, text if good else text.upper().replace(" ", "!! "), lang, good, toxic))
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, quality int, toxic int").repartition(4)


def test_quality_of_held_out_texts(spark, corpus):
    model = quality.train_quality(corpus.select("doc_id", "text"), corpus.where("doc_id % 3 > 0"))
    scored = corpus.where("doc_id % 3 = 0").select("quality", quality.quality_score(spark, model).alias("s"))
    assert scored.where("(s >= 0.5) = (quality = 1)").count() > 0.97 * scored.count()


def test_language_of_held_out_texts(spark, corpus):
    model = language.train_languages(corpus.where("doc_id % 3 > 0"), most=200)
    found = corpus.where("doc_id % 3 = 0").select("lang", language.language(spark, model).alias("f"))
    assert found.where("f.lang = lang").count() > 0.98 * found.count()


def test_toxicity_of_held_out_texts(spark, corpus):
    model = toxicity.train_toxicity(corpus.select("doc_id", "text"), corpus.where("doc_id % 3 > 0"))
    scored = corpus.where("doc_id % 3 = 0").select("toxic", toxicity.toxicity(spark, model).alias("s"))
    rates = {r.toxic: r.hit for r in scored.groupBy("toxic").agg(F.avg((F.col("s") >= 0.7).cast("int")).alias("hit")).collect()}
    assert rates[1] > 0.9 and rates[0] < 0.03


def test_odd_texts_get_a_score(spark, corpus, odd_docs):
    tongue = language.train_languages(corpus)
    good = quality.train_quality(corpus.select("doc_id", "text"), corpus)
    toxic = toxicity.train_toxicity(corpus.select("doc_id", "text"), corpus)
    rows = odd_docs.select("doc_id", "text", language.language(spark, tongue).alias("l"),
                           quality.quality_score(spark, good).alias("q"),
                           toxicity.toxicity(spark, toxic).alias("t")).collect()
    assert len(rows) == odd_docs.count()
    for r in rows:
        assert 0 <= r.q <= 1 and 0 <= r.t <= 1 and 0 <= r.l.score <= 1
        assert (r.l.lang == "und") == (not any(c.isalpha() for c in r.text or ""))


def test_without_any_labels(spark, corpus, odd_docs):
    none = corpus.limit(0)
    model = quality.train_quality(odd_docs, none)
    assert odd_docs.select(quality.quality_score(spark, model).alias("s")).where("s = 0.5").count() == odd_docs.count()
    assert toxicity.train_toxicity(odd_docs, none) is None
    tongue = language.train_languages(none)
    assert odd_docs.select(language.language(spark, tongue).alias("l")).where("l.lang <> 'und'").count() == 0


def test_statistics_of_a_text_do_not_depend_on_its_neighbours():
    texts = ["c b a", "b a b a c", "", "a", None, "b a b a c", "x " * 50]
    together = quality.text_statistics(pa.array(texts))
    for place, text in enumerate(texts):
        assert (together[place] == quality.text_statistics(pa.array([text], pa.string()))[0]).all()


def test_inflected_insults_of_a_rare_language():
    # Made up for the test: one insult in a rare language, always with another ending.
    draw, texts, toxic = random.Random(8), [], []
    for i in range(1200):
        lang, bad = "bb" if i % 8 else "aa", i % 5 == 0
        words = ["".join(draw.choices(SYLLABLES[lang].split(), k=draw.randint(1, 4))) for _ in range(80)]
        for _ in range(4 * bad):
            ending = "".join(draw.choices("abcdefghij", k=4))
            words.insert(draw.randrange(80), ("vrumpo" if lang == "aa" else "snotling") + ending)
        texts.append(" ".join(words))
        toxic.append(bad)
    texts, toxic = np.array(texts), np.array(toxic)
    held, rare = np.arange(1200) % 3 == 0, np.arange(1200) % 8 == 0
    hit = toxicity.fit_toxicity(pa.array(texts[~held]), toxic[~held]).predict(pa.array(texts[held])) >= 0.7
    assert hit[toxic[held] & rare[held]].mean() > 0.9
    assert hit[~toxic[held]].mean() < 0.03


@pytest.mark.parametrize("texts", [["a", "b"], ["", "b c"], ["same words here"] * 2, ["x" * 70_000, "y " * 900]])
def test_nothing_to_learn_about_toxicity(texts):
    assert toxicity.fit_toxicity(pa.array(texts), np.array([True, False])) is None
