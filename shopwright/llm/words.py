"""Words and runs of words as numbers, for comparing texts inside tasks."""

from __future__ import annotations

import re

import numpy as np
import xxhash

#: Letters of scripts that put no space between words: Thai, Lao, Burmese, Khmer, kana and Han.
_UNSPACED = re.compile(
    "[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]"
)
_PRIME = np.uint64(0x9E3779B97F4A7C15)


def spaced(text: str | None) -> str:
    """The text with spaces around each letter of a script that has none between words."""
    text = text or ""
    if text.isascii() or not _UNSPACED.search(text):
        return text
    return _UNSPACED.sub(r" \g<0> ", text)


def plain_word(word: str) -> str:
    """A word in lower case, without anything but letters and digits."""
    return "".join(filter(str.isalnum, word.lower()))


class HashedWords(dict):
    """The 64-bit hash of each plain word, 0 for one without letters or digits.

    Words are kept as they are met, ``limit`` at most at a time.
    """

    def __init__(self, limit: int = 500_000):
        super().__init__()
        self._limit = limit

    def __missing__(self, word: str) -> int:
        if len(self) >= self._limit:
            self.clear()
        plain = word if word.isalnum() and word.islower() else plain_word(word)
        found = xxhash.xxh3_64_intdigest(plain.encode("utf-8", "replace")) | 1 if plain else 0
        if len(word) <= 64:
            self[word] = found
        return found

    def of(self, text: str | None) -> np.ndarray:
        """Hashes of the words of a text between white space, in order."""
        words = (text or "").split()
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def mix(values: np.ndarray) -> np.ndarray:
    """Scatter 64-bit numbers evenly, each to one other."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """One number for each run of ``size`` words; a shorter text is one run."""
    words = words[words != 0]
    if not len(words):
        return words
    size = min(size, len(words))
    runs = np.zeros(len(words) - size + 1, np.uint64)
    for i in range(size):
        runs = runs * _PRIME + words[i : i + len(runs)]
    return mix(runs)
