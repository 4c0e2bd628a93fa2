"""Token ids of whole texts, one spaced-out word at a time.

No token of a word-level vocabulary crosses white space, so a text's ids are the
ids of its words in a row.  Frequent words are encoded once per worker and then
looked up.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable

import numpy as np

#: White space as Unicode defines it; ``str.split`` would also cut at four control characters.
_SPACE = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")
_CONTROLS = re.compile("[\x1c-\x1f]")
#: Words kept per worker, about 100 MB at most; longer words are not kept.
KEPT_WORDS, KEPT_LENGTH = 400_000, 64
#: Stands between words that are handled as one text; words that hold it are handled alone.
MARK = "\x01"


def split_words(text: str) -> list[str]:
    return text.split() if not _CONTROLS.search(text) else [w for w in _SPACE.split(text) if w]


class WordEncoder:
    """Encodes texts through ``encode(words)``, which gives each word's ids as bytes.

    ``specials`` maps strings that are tokens of their own wherever they stand
    in the raw text to their ids.  ``kept_words`` bounds the words looked up.
    """

    def __init__(self, encode: Callable[[list[str]], Iterable[bytes]], specials: dict[str, int],
                 kept_words: int = KEPT_WORDS):
        self._encode = encode
        self._kept_words = kept_words
        self._specials = specials
        self._cut = re.compile("(" + "|".join(map(re.escape, specials)) + ")") if specials else None
        self._known: dict[str | int, bytes] = {}

    def __call__(self, texts: list[str | None]) -> list[bytes]:
        """Little-endian unsigned 32-bit ids of each text; none for null and empty texts."""
        if len(self._known) > self._kept_words:
            self._known.clear()
        parts = [self._parts(text or "") for text in texts]
        known = self._known
        known.update({i: np.array([i], "<u4").tobytes() for i in self._specials.values()})
        new = list(set().union(*parts).difference(known))
        known.update(zip(new, self._encode(new), strict=True))
        out = [b"".join(map(known.__getitem__, words)) for words in parts]
        for word in new:
            if len(word) > KEPT_LENGTH:
                known.pop(word, None)
        return out

    def _parts(self, text: str) -> list[str | int]:
        """The words of a text, and the ids of special tokens between them."""
        if self._cut is None or not self._cut.search(text):
            return self._words(text)
        parts: list[str | int] = []
        for piece in self._cut.split(text):
            parts += [self._specials[piece]] if piece in self._specials else self._words(piece)
        return parts

    @staticmethod
    def _words(text: str) -> list[str]:
        # Lower case first only where that cannot change how characters combine.
        return split_words(text.lower() if text.isascii() else text)
