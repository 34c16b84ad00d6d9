"""Benchmark passages, document fingerprints and URL verdicts against plain computations."""

from __future__ import annotations

import hashlib
import random
import tracemalloc

import pyarrow as pa
from pyspark.sql import functions as F

from tradeflow.llm import decontaminate, parsing, reputation
from tradeflow.llm.reputation import Rule

from .conftest import ODD_TEXTS


def made_up_text(draw, words):
    return " ".join("".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=draw.randint(2, 9))) for _ in range(words))


def edit_distance_to_part(passage, text):
    row = [0] * (len(text) + 1)
    for c in passage:
        last, row = row, [row[0] + 1]
        for j, t in enumerate(text):
            row.append(min(last[j] + (c != t), last[j + 1] + 1, row[j] + 1))
    return min(row)


def test_passages_within_the_edit_budget_are_found(spark):
    draw = random.Random(2)
    passages = [made_up_text(draw, draw.randint(8, 30)) for _ in range(20)]
    docs = []
    for i in range(120):
        passage = list(draw.choice(passages))
        for _ in range(draw.choice([0, 1, 3, 8, 12, 20])):
            at = draw.randrange(len(passage))
            passage[at:at + 1] = draw.choice(["", "x", passage[at] + "y"])
        docs.append((i, made_up_text(draw, 30) + " " + "".join(passage).replace(" ", "\n ").upper() + " " + made_up_text(draw, 9)))
    benchmark = spark.createDataFrame([*enumerate(passages), (98, None), (99, "tiny")], "item_id int, text string")
    found = spark.createDataFrame(docs, "doc_id int, text string").repartition(3).select(
        "doc_id", F.explode(decontaminate.passages_in(spark, benchmark)).alias("f")).select("doc_id", "f.*").collect()
    best = {}
    for i, text in docs:
        plain = " ".join(text.lower().split())
        for j, passage in enumerate(passages):
            edits = edit_distance_to_part(passage, plain)
            if len(passage) >= 8 and edits <= int(len(passage) * 0.1):
                best[i, j] = edits
    assert {(r.doc_id, r.item_id): r.edits for r in found} == best


def test_blocks_and_odd_rows(spark, odd_docs):
    benchmark = spark.createDataFrame([(i, f"The cat sat on the MAT and looked {x}") for i, x in enumerate("aabc")],
                                      "item_id long, text string")
    assert len(list(decontaminate.blocks(benchmark, 0.1, most=50))) == 4
    found = odd_docs.select("doc_id", decontaminate.passages_in(spark, benchmark).alias("f")).collect()
    assert len(found) == len(ODD_TEXTS)
    assert sorted(r.doc_id for r in found if r.f) == [1, 12, 12]
    none = odd_docs.select(decontaminate.passages_in(spark, benchmark.limit(0)).alias("f"))
    assert none.where("size(f) > 0").count() == 0


def test_edited_texts_and_likeness(spark, odd_docs):
    rows = parsing.edited_fingerprints(odd_docs).collect()
    texts = sorted(((i is not None, i or 0, t or "") for i, t in ODD_TEXTS))
    wanted = []
    for at, (known, i, text) in enumerate(texts):
        after, n = texts[(at + 1) % len(texts)][2], len(text) // 4
        edited = text[:len(text) - n] + after[:n]
        wanted.append((i if known else None, len(text), hashlib.sha256(edited.encode()).hexdigest()))
    assert sorted(wanted, key=str) == sorted(((r.doc_id, r.n_chars, r.edited_sha256) for r in rows), key=str)
    assert len({r.fingerprint for r in rows if r.doc_id in (1, 12)}) == 1
    assert all(0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1 for r in rows)
    assert parsing.edited_fingerprints(odd_docs.limit(0)).count() == 0


def test_next_text_across_many_ranges(spark):
    docs = spark.range(0, 3000, 3).select(F.col("id").alias("doc_id"), F.col("id").cast("string").alias("text"))

    def next_texts(texts):
        return [pa.array(texts[:-1]), pa.array(texts[1:])]

    rows = parsing.with_next(docs.repartition(7, "text"), next_texts, "text string, next string", ranges=20).collect()
    assert {(r.text, r.next) for r in rows} == {(str(i), str((i + 3) % 3000)) for i in range(0, 3000, 3)}
    assert len(rows) == 1000


def test_shared_passages_have_like_fingerprints():
    draw = random.Random(4)
    text, other = made_up_text(draw, 600), made_up_text(draw, 600)
    own, *others = parsing.sketches(pa.array([text, text, "pre" + text, other, text[:2000] + other[:800]]))
    same, moved, apart, partly = [parsing.likeness(own[None], o[None])[0] for o in others]
    assert same == 1 and moved > 0.9 and apart < 0.1 and 0.2 < partly < 0.9


def test_short_texts_are_nearer_to_their_edited_copy():
    draw = random.Random(6)
    texts = [made_up_text(draw, words) for words in (3, 4, 5, 6, 8, 10, 15) * 20]
    edited = [t[:len(t) - len(t) // 4] + after[:len(t) // 4] for t, after in zip(texts, texts[1:] + texts[:1], strict=True)]
    own, other = parsing.sketches(pa.array(texts)), parsing.sketches(pa.array(edited))
    near, apart = parsing.likeness(own, other), parsing.likeness(own, own[[*range(1, len(own)), 0]])
    assert (near > apart).mean() > 0.97 and apart.max() < 0.2


def test_rules_and_reputation(spark):
    # Made-up hosts: one suffix whose judged pages were all blocked, one where they were allowed.
    rules = [Rule(True, "good", "/a"), Rule(False, "bad", "/a"), Rule(True, "x.bad", "/a/b")]
    urls = ["http://h.good/a", "HTTP://U@X.bad:80/a", "https://X.BAD/a/b?c=/d", "http://x.bad?q", "no scheme",
            None, "", "http://", "http://new.good/c", "http://h.bad/c#://", "http://notbad/a"]
    many = [f"http://h{i % 5}.bad/a/{i}" for i in range(60)] + [f"http://h{i % 5}.good/a/{i}" for i in range(60)]
    pages = spark.createDataFrame([*enumerate(urls + many), (None, "http://h.good/a")], "page_id long, url string")
    rows = {r.page_id: r[1:] for r in reputation.judge_urls(pages.withColumn("host", F.lit(1)), rules).collect()}
    assert len(rows) == len(urls + many) + 1
    assert rows[0] == ("h.good", "/a", "good/a", "allow")
    assert rows[2] == ("x.bad", "/a/b", "x.bad/a/b", "allow")
    assert rows[3][:3] == ("x.bad", "", None)
    assert [rows[i] for i in (4, 5, 6)] == [("", "", None, "allow")] * 3
    assert rows[8] == ("new.good", "/c", None, "allow")
    assert rows[9] == ("h.bad", "/c", None, "block")
    assert rows[10][:3] == ("notbad", "/a", None)
    assert reputation.judge_urls(pages.limit(0), rules).count() == 0


def test_passages_in_late_rows_of_a_large_batch():
    draw = random.Random(7)
    letters = "".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=900_000))
    short = [letters[at:at + 9] for at in range(0, 600_000, 10)]
    block = decontaminate.Passages([*range(60_001)], [*short, letters[600_000:]], 0.1)
    found = block.find(pa.array(["nothing here"] * 20_000 + short[-500:]))
    assert not any(found[:20_000])
    assert [[f["item_id"] for f in row] for row in found[20_000:]] == [[i] for i in range(59_500, 60_000)]


def test_reputation_of_registered_domains(spark):
    # Made-up hosts: of two sites under one suffix of two labels, the judged pages of one were all blocked.
    rules = [Rule(False, "site.co.uk", "/a"), Rule(True, "fine.co.uk", "/a")]
    judged = [f"http://h{i % 5}.site.co.uk/a/{i}" for i in range(60)] + [f"http://h{i % 9}.fine.co.uk/a/{i}" for i in range(600)]
    new = ["http://news.site.co.uk/c", "http://news.site.co.uk:8080/c", "http://me@h1.site.co.uk:80/c", "http://news.fine.co.uk:80/c",
           "http://other.co.uk/c"]
    pages = spark.createDataFrame([*enumerate(new + judged)], "page_id long, url string")
    rows = {r.page_id: r for r in reputation.judge_urls(pages, rules).collect()}
    assert len(rows) == len(new + judged)
    assert [rows[i].verdict for i in range(5)] == ["block"] * 3 + ["allow"] * 2
    assert rows[1].host == "news.site.co.uk:8080"


def test_short_passages_get_their_whole_edit_budget():
    # Made up for the test: each copy has as many changed letters as a tenth of its length allows.
    for size in (8, 10, 15, 20, 23, 30, 31, 40):
        passage = "abcdefghijklmnopqrstuvwxyz0123456789äöüß"[:size]
        edits = size // 10
        copy = "".join("_" if edits and i % (size // edits) == size // edits // 2 else c for i, c in enumerate(passage))
        found = [x for block in decontaminate.indexed([1], [passage], 0.1)
                 for x in block.find(pa.array(["some text", f"before {copy} after"]))[1]]
        assert found == [{"item_id": 1, "start": 7, "edits": sum(a != b for a, b in zip(passage, copy, strict=True))}]


def test_repetitive_texts_take_bounded_memory(monkeypatch):
    """A rule of dashes in a passage meets texts that are all dashes."""
    block = decontaminate.Passages([1, 2], ["-" * 200, "a table " + "-" * 80 + " and its end"], 0.1)
    text = pa.array(["-" * 160_000, "x" + "-" * 3000 + " some words a table " + "-" * 79 + " and its end", "-" * 150])
    tracemalloc.start()
    found = block.find(text)
    assert tracemalloc.get_traced_memory()[1] < 400 << 20
    tracemalloc.stop()
    assert [[(x["item_id"], x["edits"]) for x in row] for row in found] == [[(1, 0)], [(1, 0), (2, 1)], []]
    # Slices of any size find the same.
    monkeypatch.setattr(decontaminate, "MOST_SHARED", 500)
    assert block.find(text.slice(1)) == found[1:]
