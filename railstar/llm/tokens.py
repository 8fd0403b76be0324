"""Token ids of whole texts, for a lower-case byte-level BPE that drops white space."""

from __future__ import annotations

import os
import sys
from array import array

import numpy as np

# Ids are kept as little-endian unsigned 32-bit numbers.
ID_TYPE = np.dtype("<u4")

# Byte-level BPE writes each byte as one printable character: printable Latin-1 bytes
# stand for themselves, and the others follow from code point 256 on.
_PRINTABLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
_BYTE_CHARACTERS = {b: 256 + i for i, b in enumerate(sorted({*range(256)} - _PRINTABLE))}

# Below this code point, a lower-case letter is its own normal form.
_PLAIN_LETTERS_END = "ɐ"


def packed(ids: list[int]) -> bytes:
    """Ids as bytes of ``ID_TYPE``; for a few ids this is faster than numpy."""
    numbers = array("I", ids)
    if sys.byteorder == "big":
        numbers.byteswap()
    return numbers.tobytes()


class WordTokenizer:
    """Encodes texts word by word and remembers the ids of words it has seen.

    Fits ``word_bpe_49k.json``: it lower-cases, drops white space and splits there,
    so the ids of a text are the ids of its words in order.  Most words of a corpus
    repeat, and a look-up costs far less than encoding them again.  Plain letters,
    perhaps with a full stop or comma behind them, go straight to the merge table;
    every other word takes the tokenizer's whole path.  At most ``capacity`` words are
    remembered (about 200 bytes each); then the memory starts anew.
    """

    def __init__(self, path: str, capacity: int = 400_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._merge = self._tokenizer.model.tokenize
        self._capacity = capacity
        self._ids: dict[bytes, bytes] = {}
        self._marks = {mark: self._whole_path(mark) for mark in ".,"}

    def _whole_path(self, word: str) -> bytes:
        return packed(self._tokenizer.encode(word, add_special_tokens=False).ids)

    def _encode_word(self, word: bytes) -> bytes:
        text = word.decode()
        mark = self._marks.get(text[-1], b"")
        letters = (text[:-1] if mark else text).lower()
        if not letters.isalpha() or max(letters) >= _PLAIN_LETTERS_END:
            return self._whole_path(text)
        if not letters.isascii():
            letters = letters.encode().decode("latin-1").translate(_BYTE_CHARACTERS)
        return packed([t.id for t in self._merge(letters)]) + mark

    def encode(self, text: str | None, block: int = 100_000) -> bytes:
        """The ids of the whole text as packed 32-bit numbers; none for null."""
        words = (text or "").encode().split()
        known, parts = self._ids, []
        for i in range(0, len(words), block):
            part = words[i:i + block]
            if len(known) > self._capacity:
                known.clear()
            for word in part:
                if word not in known:
                    known[word] = self._encode_word(word)
            parts.append(b"".join(map(known.__getitem__, part)))
        return b"".join(parts)


_loaded: dict[str, WordTokenizer] = {}


def word_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of this Python process for ``path``, loaded once."""
    if path not in _loaded:
        _loaded[path] = WordTokenizer(path)
    return _loaded[path]


def default_tokenizer_path() -> str:
    """``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
