"""Packing and token files against the tokenizer itself."""

from __future__ import annotations

import os
import uuid
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from tradeflow.llm import packing, token_files
from tradeflow.session import checkpoint_root

from .conftest import ODD_TEXTS


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def expected(tokenizer_file):
    encode = Tokenizer.from_file(tokenizer_file).encode
    return [(i, tuple(encode(t or "", add_special_tokens=False).ids)) for i, t in ODD_TEXTS]


def test_packed_pieces_hold_every_id_once(odd_docs, tokenizer_file, expected):
    rows = packing.pack_documents(odd_docs, tokenizer_file, size=64).collect()
    sequences: dict[int, list] = {}
    for r in rows:
        assert len(r.ids) == 4 * r.length
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for pieces in sequences.values():
        ends = np.cumsum([n for _, n in sorted(pieces)])
        assert ends[-1] <= 64
        assert [o for o, _ in sorted(pieces)] == [0, *ends[:-1]]
    ids = Counter()
    for (doc_id, start), n in Counter((r.doc_id, r.start) for r in rows).items():
        ids[doc_id] += n * (start == 0)
    assert ids == Counter(i for i, _ in ODD_TEXTS)
    for doc_id, tokens in expected:
        pieces = {r.start: r for r in rows if r.doc_id == doc_id}
        joined = b"".join(bytes(pieces[s].ids) for s in sorted(pieces))
        assert tuple(np.frombuffer(joined, "<u4")) == (*tokens, 1)
        assert {r.doc_tokens for r in pieces.values()} == {len(tokens) + 1}


def test_best_fit_takes_the_tightest_window():
    lengths = np.array([6, 5, 4, 3, 2])
    windows, offsets = packing.best_fit_decreasing(lengths, 10)
    assert windows.tolist() == [0, 1, 0, 1, 1]
    assert offsets.tolist() == [0, 0, 6, 5, 8]


def test_packing_wastes_little():
    lengths = np.random.default_rng(1).integers(1, 2049, 5000)
    windows, _ = packing.best_fit_decreasing(lengths, 2048)
    assert lengths.sum() > 0.98 * 2048 * (windows.max() + 1)


def test_token_files_round_trip(spark, odd_docs, tokenizer_file, expected):
    folder = f"{checkpoint_root(spark)}/{uuid.uuid4().hex}"
    files = token_files.write_token_files(odd_docs, tokenizer_file, folder)
    rows = sorted(token_files.read_token_files(files).collect(), key=lambda r: r.start)
    order = [r.doc_id for r in rows]
    assert order == sorted(order, key=lambda i: (i is not None, i))
    found = [(r.doc_id, tuple(np.frombuffer(r.ids, "<u4"))) for r in rows]
    assert Counter(found) == Counter((i, (*ids, 2)) for i, ids in expected)
    assert [r.start for r in rows] == [0, *np.cumsum([len(ids) for _, ids in found])[:-1]]


def test_one_document_is_read_alone_and_damage_is_noticed(tmp_path):
    path = tmp_path / "made-up.tokens"
    writer = token_files.TokenFileWriter(path.open("wb"), 2)
    for i in range(3):
        writer.write(i, np.arange(100) + i)
    writer.close()
    store, place = token_files.store_of(path.as_uri())
    with store.open_input_file(place) as file:
        assert token_files.TokenFile(file).ids(1).tolist() == list(range(1, 101))
    damaged = bytearray(path.read_bytes())
    damaged[writer.sizes[0][0] + writer.sizes[1][0] // 2] ^= 255
    path.write_bytes(damaged)
    with store.open_input_file(place) as file:
        held = token_files.TokenFile(file)
        assert held.ids(0)[0] == 0
        with pytest.raises(Exception):
            held.ids(1)


def test_empty_table(spark, odd_docs, tokenizer_file):
    none = odd_docs.limit(0)
    assert packing.pack_documents(none, tokenizer_file).count() == 0
    files = token_files.write_token_files(none, tokenizer_file, f"{checkpoint_root(spark)}/{uuid.uuid4().hex}")
    assert token_files.read_token_files(files).count() == 0
