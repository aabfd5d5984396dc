"""Token ids of whole texts, computed word by word inside Spark tasks."""

from __future__ import annotations

import os
from collections.abc import Iterable
from itertools import islice

import numpy as np

#: A worker drops the ids of words it has not met while it learnt this many others.
REMEMBERED = 250_000
#: Texts whose new words are encoded in one call.
TOGETHER = 64


#: ASCII punctuation that ends words; after a letter or digit it is always split off as one run.
PUNCTUATION = b".,;:!?%$#&*()|-\""


class WordTokenizer:
    """Ids of texts under a tokenizer that never joins text across blanks.

    Such a tokenizer (lower case, letters split from the rest before the merges,
    word ends marked ``</w>``) gives a text the ids of its blank-separated words
    in a row.  Most words of a corpus repeat, so each worker keeps the ids of
    those it has seen and encodes only new ones, many at a time.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._ends = np.zeros(self._tokenizer.get_vocab_size(), dtype=bool)
        self._ends[[i for token, i in self._tokenizer.get_vocab().items() if token.endswith("</w>")]] = True
        self._ids: dict[bytes, bytes] = {}
        self._older: dict[bytes, bytes] = {}

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        found = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, dtype="<u4") for x in found]

    def _learn(self, new: set[bytes]) -> None:
        """Remember the ids of the words ``new``."""
        if not new:
            return
        parts = {}
        for word in new:
            stem = word.rstrip(PUNCTUATION)
            if stem and stem != word and stem[-4:].decode(errors="ignore")[-1:].lower().isalnum():
                parts[word] = stem, word[len(stem) :]
        plain = [w for w in (new - parts.keys()).union(*parts.values()) if w not in self._ids]
        letters = [w for w in plain if w.decode().isalpha()]
        if letters:  # one run of letters each, so one word end each
            ids = self._encode([b" ".join(letters).decode()])[0]
            ends = (np.flatnonzero(self._ends[ids]) + 1).tolist()
            if len(ends) == len(letters):
                self._ids |= {w: ids[a:b].tobytes() for w, a, b in zip(letters, [0, *ends], ends, strict=False)}
        rest = [w for w in plain if w not in self._ids]
        self._ids |= {w: ids.tobytes() for w, ids in zip(rest, self._encode([w.decode() for w in rest]), strict=True)}
        self._ids |= {word: self._ids[stem] + self._ids[tail] for word, (stem, tail) in parts.items()}

    def encode(self, texts: Iterable[str | None]) -> Iterable[bytes]:
        """Per text its ids as little-endian unsigned 32-bit integers; null counts as empty."""
        texts = iter(texts)
        while some := list(islice(texts, TOGETHER)):
            split = [(text or "").encode().lower().split() for text in some]
            if len(self._ids) > REMEMBERED:
                self._ids, self._older = {}, self._ids
            new = [w for w in set().union(*split) if w not in self._ids]
            met = {w: self._older[w] for w in new if w in self._older}
            self._ids |= met
            self._learn({w for w in new if w not in met})
            for words in split:
                yield b"".join(map(self._ids.__getitem__, words))


_loaded: dict[str, WordTokenizer] = {}


def tokenizer(path: str) -> WordTokenizer:
    """The worker's tokenizer for ``path``, loaded once per process."""
    if path not in _loaded:
        _loaded[path] = WordTokenizer(path)
    return _loaded[path]
