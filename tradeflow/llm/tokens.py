"""Token ids of whole text columns with the ``tokenizers`` library.

Invented or rare words aside, a corpus repeats its words.  A tokenizer that never joins text
across white space gives a word the same ids wherever it stands, so each distinct word is
encoded once per worker and its ids are copied from then on.
"""

from __future__ import annotations

import os
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

KEPT_WORDS = 1_000_000
# ASCII punctuation that the tokenizer always cuts off the letters before it.
CLOSING = ".,;:!?|#$%&*"


class WordEncoder:
    """Encodes Arrow text columns exactly as the tokenizer encodes each whole text.

    Fits tokenizers that drop white space and split at it.  Words seen before are looked up; the
    store starts afresh once it holds ``kept`` words, so memory stays bounded.
    """

    def __init__(self, definition: str, kept: int = KEPT_WORDS):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.kept = kept
        self._forget()

    def _forget(self) -> None:
        self.slots: dict[str, int] = {}
        self.starts = np.zeros(1 << 16, np.int64)
        self.ids = np.zeros(1 << 18, np.uint32)

    def _store(self, words: list[str], lengths: np.ndarray, flat: np.ndarray) -> None:
        first = len(self.slots)
        ends = self.starts[first] + np.cumsum(lengths)
        while first + len(words) + 1 > len(self.starts):
            self.starts = np.concatenate([self.starts, np.zeros_like(self.starts)])
        while ends[-1] > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        self.ids[self.starts[first]:ends[-1]] = flat
        self.starts[first + 1:first + 1 + len(words)] = ends
        self.slots.update(zip(words, range(first, first + len(words)), strict=True))

    def _ids_of(self, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The stored ids of these slots end to end, and how many each has."""
        begins = self.starts[places]
        lengths = self.starts[places + 1] - begins
        ends = np.cumsum(lengths)
        return self.ids[np.arange(ends[-1] if len(ends) else 0) + np.repeat(begins - ends + lengths, lengths)], lengths

    def _learn(self, words: list[str]) -> None:
        """Encode new words; letters with punctuation after them are put together from both parts."""
        whole, joined, halves = [], [], []
        for word in words:
            core = word.rstrip(CLOSING)
            if core.isalpha() and (len(core) < len(word) or core.isascii() and not core.islower()):
                joined.append(word)
                halves += (core.lower() if core.isascii() else core, word[len(core):])
            else:
                whole.append(word)
        if new := [w for w in dict.fromkeys([*whole, *halves]) if w not in self.slots]:
            encoded = [e.ids for e in self.tokenizer.encode_batch_fast(new, add_special_tokens=False)]
            lengths = np.fromiter(map(len, encoded), np.int64, len(encoded))
            self._store(new, lengths, np.fromiter(chain.from_iterable(encoded), np.uint32, int(lengths.sum())))
        if joined := [(w, i) for i, w in enumerate(joined) if w not in self.slots]:
            places = np.fromiter((self.slots[h] for _, i in joined for h in halves[2 * i:2 * i + 2]), np.int64, 2 * len(joined))
            flat, lengths = self._ids_of(places)
            self._store([w for w, _ in joined], lengths.reshape(-1, 2).sum(1), flat)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids end to end, and where each text's ids start (one more entry than texts).

        A null text has no ids, like an empty one.
        """
        split = pc.ascii_split_whitespace(texts.fill_null(""))
        bounds = split.offsets.to_numpy(zero_copy_only=False).astype(np.int64)
        words = split.flatten().dictionary_encode()
        codes = words.indices.to_numpy(zero_copy_only=False)
        distinct = words.dictionary.to_pylist()
        if len(self.slots) > self.kept:
            self._forget()
        if new := [w for w in distinct if w not in self.slots]:
            self._learn(new)
        known = np.fromiter(map(self.slots.__getitem__, distinct), np.int64, len(distinct))
        flat, lengths = self._ids_of(known[codes])
        ends = np.zeros(len(codes) + 1, np.int64)
        np.cumsum(lengths, out=ends[1:])
        return flat, ends[bounds - bounds[0]]


@lru_cache(maxsize=2)
def encoder(definition: str) -> WordEncoder:
    """One encoder per worker process and tokenizer, kept from task to task."""
    return WordEncoder(definition)


def definition_of(path: str) -> str:
    """The tokenizer file's content, which tasks receive as a broadcast variable."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def with_end(ids: np.ndarray, starts: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The same ids with ``end_id`` after each text."""
    return np.insert(ids, starts[1:], end_id), starts + np.arange(len(starts))
