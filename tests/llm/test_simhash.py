"""SimHash groups against fingerprints and links computed one by one."""

from __future__ import annotations

import random
import re

import xxhash

from tradeflow.llm import components, simhash

from .conftest import ODD_TEXTS


def plain_fingerprint(text, shingle):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    width = min(shingle, len(words))
    spans = [" ".join(words[i:i + width]) for i in range(len(words) - width + 1)] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in spans]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(items, near):
    group = {i: i for i in items}
    for _ in items:
        for a in items:
            for b in items:
                if near(a, b):
                    group[a] = group[b] = min(group[a], group[b])
    return group


def test_groups_of_odd_texts(odd_docs):
    rows = simhash.near_duplicates(odd_docs).collect()
    prints = {i: plain_fingerprint(t, 3) for i, t in ODD_TEXTS if i is not None}
    groups = plain_groups(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 2)
    assert len(rows) == len(ODD_TEXTS)
    for r in rows:
        if r.doc_id is not None:
            assert (r.fingerprint, r.component_id) == (f"{prints[r.doc_id]:016x}", groups[r.doc_id])
    assert simhash.near_duplicates(odd_docs.limit(0)).count() == 0


def test_links_connect_all_fingerprints_within_the_distance(spark):
    draw = random.Random(3)
    bits = {0, (1 << 64) - 1}
    for _ in range(12):
        at = draw.getrandbits(64)
        for _ in range(12):
            bits.add(at)
            for _ in range(draw.randint(1, 3)):
                at ^= 1 << draw.randrange(64)
    table = spark.createDataFrame([(b - (1 << 64) if b >> 63 else b,) for b in bits], "bits long")
    for distance in (0, 2, 4):
        found = components.connected_components(simhash.links(table, distance)).collect()
        signed = [r.bits for r in table.collect()]
        groups = plain_groups(signed, lambda a, b, d=distance: ((a ^ b) & (1 << 64) - 1).bit_count() <= d)
        alone = {b: b for b in signed}
        assert alone | {r.node: r.component for r in found} == groups


def test_components_of_a_long_chain_and_a_large_star(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(1, i) for i in range(1000, 1400)]
    found = components.connected_components(spark.createDataFrame(chain + star, "a long, b long"))
    rows = {r.node: r.component for r in found.collect()}
    assert rows == {i: 100 for i in range(100, 161)} | {i: 1 for i in [1, *range(1000, 1400)]}


def test_different_texts_with_one_id_both_stay(spark):
    texts = ["the first text is about cats and dogs", "another one speaks of the weather at sea", "the first text is about cats and dogs"]
    rows = [(5, texts[0], "a"), (5, texts[1], "b"), (7, texts[2], "c"), (None, texts[1], "d"), (None, "no id but its own words", "e"),
            (None, "no id but its own words", "e"), (9, texts[1], "f"), (9, None, "g")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, bits string").repartition(4)
    kept = simhash.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.bits for r in kept.collect()) == ["a", "b", "e", "g"]
    assert simhash.without_near_duplicates(docs.limit(0)).count() == 0
