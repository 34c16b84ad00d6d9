"""Every corpus job on whole tables with odd rows: columns, held-out rows, decisions and checksums."""

from __future__ import annotations

import hashlib
import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tradeflow.llm import jobs

# Made-up odd rows: ids above those of the test table.
ODD = [(900001, None), (900002, ""), (900003, " \n "), (900004, "Éa ßtraße 東京 don't"), (900005, "42"), (900006, "word " * 9000)]


@pytest.fixture(scope="module")
def corpus(spark, small_dir, tmp_path_factory):
    """The smallest test tables with odd rows, and the same with no documents; texts by doc_id."""
    full, empty = (str(tmp_path_factory.mktemp(name)) for name in ("full", "empty"))
    docs = jobs.table(spark, small_dir, "documents")
    odd = spark.createDataFrame(ODD, "doc_id long, text string").select(
        *[c if c in ("doc_id", "text") else F.lit(None).cast(docs.schema[c].dataType).alias(c) for c in docs.columns])
    docs.union(odd).write.parquet(f"{full}/documents.parquet")
    docs.limit(0).write.parquet(f"{empty}/documents.parquet")
    for name in ("labels", "pages", "benchmark"):
        for folder in (full, empty):
            table = jobs.table(spark, small_dir, name)
            (table if folder == full or name == "benchmark" else table.limit(0)).write.parquet(f"{folder}/{name}.parquet")
    return full, empty, {r.doc_id: r.text or "" for r in jobs.table(spark, full, "documents").collect()}


def part(doc_id, parts):
    return zlib.crc32(str(doc_id).encode()) % parts


def ids_of(text, end):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return np.array([*tokenizer.encode(text, add_special_tokens=False).ids, end], np.uint32)


@pytest.mark.parametrize("job, columns, parts, left_out, least", [
    (jobs.quality_scores, ["doc_id", "held_out", "score", "predicted"], 5, 0, 0.3),
    (jobs.toxicity_scores, ["doc_id", "held_out", "score", "predicted"], 3, 1, 0.7),
    (jobs.document_languages, ["doc_id", "held_out", "lang_pred", "score"], 3, 1, None),
    (jobs.language_model_scores, ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"], 10, 0, None)])
def test_learned_scores(spark, corpus, job, columns, parts, left_out, least):
    full, empty, texts = corpus
    found = job(spark, full)
    assert found.columns[:len(columns)] == columns
    rows = found.collect()
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    for r in rows:
        assert r.held_out == (part(r.doc_id, parts) == left_out)
        if least:
            assert 0 <= r.score <= 1 and r.predicted == (r.score >= least)
        if "lang_pred" in columns:
            assert (r.lang_pred == "und") == (not any(c.isalpha() for c in texts[r.doc_id]))
    assert job(spark, empty).count() == 0


def test_packed_and_stored_ids(spark, corpus):
    full, empty, texts = corpus
    pieces, filled = {}, {}
    for r in jobs.packed_documents(spark, full).collect():
        pieces.setdefault(r.doc_id, []).append(r)
        filled.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert set(pieces) == set(texts)
    for i, text in texts.items():
        ids, at = ids_of(text, 1), 0
        for r in sorted(pieces[i], key=lambda r: r.start):
            assert (r.start, r.doc_tokens) == (at, len(ids))
            at += r.length
            assert r.ids_crc32 == zlib.crc32(ids[r.start:at].tobytes())
        assert at == len(ids)
    for places in filled.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 2048
    start = 0
    for r in jobs.tokenized_documents(spark, full).orderBy("doc_id").collect():
        ids = ids_of(texts[r.doc_id], 2)
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert jobs.packed_documents(spark, empty).count() == jobs.tokenized_documents(spark, empty).count() == 0


def test_fingerprints_of_edited_texts(spark, corpus):
    full, empty, texts = corpus
    order = sorted(texts)
    following = dict(zip(order, order[1:] + order[:1], strict=True))
    for r in jobs.document_fingerprints(spark, full).collect():
        text = texts[r.doc_id]
        cut = len(text) // 4
        edited = text[:len(text) - cut] + texts[following[r.doc_id]][:cut]
        assert (r.n_chars, r.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert 0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1
    assert jobs.document_fingerprints(spark, empty).count() == 0


@pytest.mark.parametrize("job, rows", [
    (jobs.near_duplicate_groups, None), (jobs.mixed_documents, None), (jobs.documents_for_items, 0), (jobs.benchmark_leaks, 0)])
def test_other_jobs_take_odd_and_empty_tables(spark, corpus, job, rows):
    full, empty, texts = corpus
    found = job(spark, full).count()
    assert found == len(texts) if rows is None else found > 0
    assert job(spark, empty).count() == 0


def test_pages(spark, corpus):
    full, empty, _ = corpus
    found = jobs.url_verdicts(spark, full)
    assert found.columns == ["page_id", "host", "path", "rule", "verdict"]
    assert found.count() == jobs.table(spark, full, "pages").count()
    assert jobs.url_verdicts(spark, empty).count() == 0
