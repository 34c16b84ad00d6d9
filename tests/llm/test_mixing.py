"""Word-count scores against a plain computation; context mixing by what it learns."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tradeflow.llm import mixing

from .conftest import ODD_TEXTS


def tokens(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lower), None]


def test_word_counts_and_odd_rows(odd_docs):
    learned = [t for i, t in ODD_TEXTS if i not in (7, 12)]
    count = Counter(w for t in learned for w in tokens(t))
    total, kinds = sum(count.values()), len(count)
    rows = mixing.score(odd_docs, *mixing.fit(odd_docs.where("doc_id IS NULL OR doc_id NOT IN (7, 12)"))).collect()
    found = Counter((r.doc_id, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 4)) for r in rows)
    assert found == Counter((i, len(tokens(t)), sum(w in count for w in tokens(t)), total, round(sum(
        math.log10((count[w] + 0.1) / (total + 0.1 * (kinds + 1))) for w in tokens(t)), 4)) for i, t in ODD_TEXTS)
    assert all(r.score < 0 and r.bits_per_byte > 0 for r in rows)
    assert mixing.score(odd_docs.limit(0), *mixing.fit(odd_docs.limit(0))).count() == 0


def test_familiar_text_is_likelier(spark):
    draw = random.Random(1)
    words = ["".join(draw.choices(["ka", "lo", "mir", "te"], k=draw.randint(1, 3))) for _ in range(50)]
    texts = [(i, " ".join(draw.choices(words, k=60))) for i in range(300)]
    scorer, counts = mixing.fit(spark.createDataFrame(texts, "doc_id long, text string"))
    new = [(0, " ".join(draw.choices(words, k=60))), (1, "".join(draw.choices("abcdefghijkl mnop", k=240)))]
    own, strange = mixing.score(spark.createDataFrame(new, "doc_id long, text string"), scorer, counts).orderBy(
        "doc_id").collect()
    assert own.bits_per_byte < 2.5 < 5 < strange.bits_per_byte
    assert own.score > own.base_score * 1.2


def test_probabilities_of_all_next_bytes_add_up(spark):
    scorer, _ = mixing.fit(spark.createDataFrame([("the cat sat on the mat",)] * 5, "text string"))
    data, _ = mixing.plain_bytes(pa.array(["the cat"]))
    before = mixing.sequences(data)[10] & ~np.uint64(255)
    every = scorer.mixer.log10_probability(before | np.arange(256, dtype=np.uint64))
    assert abs((10 ** every).sum() - 1) < 1e-6


def test_no_context_gets_the_counts_of_another(spark):
    # Made up for the test: random letters, which have very many different contexts.
    draw = random.Random(6)
    texts = ["".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=60)) for _ in range(600)]
    scorer, _ = mixing.fit(spark.createDataFrame([*enumerate(texts[:500])], "doc_id long, text string"))

    def sequences(some):
        data, _ = mixing.plain_bytes(pa.array(some))
        return mixing.sequences(data)[data != mixing.PAD]

    def contexts(key):
        byte, before = key & 255, key >> 8
        for bit in range(7, -1, -1):
            yield [(n, before % 256 ** n, (256 | byte) >> (bit + 1)) for n in range(1, 6)], byte >> bit & 1

    seen = Counter((c, bit) for key in sequences(texts[:500]).tolist() for found, bit in contexts(key) for c in found)
    new = sequences(texts[400:])
    wanted = [[[math.log((seen[c, 1] + 0.03) / (seen[c, 0] + 0.03)) for c in found] for found, _ in contexts(key)]
              for key in new.tolist()]
    assert np.allclose(scorer.mixer.inputs(new, 0)[0], wanted, atol=0.002)
