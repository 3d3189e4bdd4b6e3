"""Splitting texts at white space, with a bounded cache of each chunk's token ids."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

_SPACE = regex.compile(r"\s+")
#: Characters that str.split() takes for white space and the tokenizers do not.
_SEPARATORS = regex.compile("[\x1c-\x1f]")
#: All characters before this one have long been letters, or not, in every Unicode version.
FIRST_RARE = "\u0530"


def split_chunks(text: str | None) -> list[str]:
    """The runs of a text between white space; none for null."""
    if not text:
        return []
    if _SEPARATORS.search(text):
        return [chunk for chunk in _SPACE.split(text) if chunk]
    return text.split()


def split_column(texts: pa.Array) -> pa.ListArray:
    """Like ``split_chunks`` for a column, but white space at either end of a text leaves an empty chunk."""
    if pc.any(pc.match_substring_regex(texts, _SEPARATORS.pattern)).as_py():
        return pa.array([split_chunks(text) for text in texts.to_pylist()], pa.list_(texts.type))
    return pc.utf8_split_whitespace(texts)


class ChunkCache:
    """Remembers the ids of chunks, as bytes; all unseen chunks of some texts are encoded together.

    ``encode_all`` gets the unseen chunks, and the ids of all that are remembered.
    Holds about ``limit`` chunks and then starts afresh, so its memory is bounded while its
    answers never change. Long chunks are not kept.
    """

    def __init__(self, encode_all: Callable[[list[str], dict[str, bytes]], list[bytes]], limit: int = 1_200_000):
        self._encode_all, self._limit = encode_all, limit
        self._seen: dict[str, bytes] = {}

    def clear(self) -> None:
        self._seen = {}

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text, as little-endian 32-bit integers."""
        if len(self._seen) > self._limit:
            self.clear()
        seen, split = self._seen, [split_chunks(text) for text in texts]
        new = list(set().union(*split).difference(seen))
        seen.update(zip(new, self._encode_all(new, seen), strict=True))
        coded = [b"".join(map(seen.__getitem__, chunks)) for chunks in split]
        for chunk in new:
            if len(chunk) > 64:
                del seen[chunk]
        return coded

    def encode_column(self, texts: pa.Array, end: bytes = b"") -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, each text's followed by ``end``, and how many each text has.

        Every distinct chunk of the column is looked up once, however often it occurs.
        """
        seen, split = self._seen, split_column(texts)
        found = pc.dictionary_encode(split.flatten())
        chunks = found.dictionary.to_numpy(zero_copy_only=False).tolist()
        ids = list(map(seen.get, chunks))
        new = [at for at, known in enumerate(ids) if known is None]
        for at, coded in zip(new, self._encode_all([chunks[at] for at in new], seen), strict=True):
            ids[at] = coded
            if len(chunks[at]) <= 64:
                seen[chunks[at]] = coded
        if len(seen) > self._limit:  # go on with those of this column, among them the frequent ones
            self._seen = {chunk: coded for chunk, coded in zip(chunks, ids, strict=True) if len(chunk) <= 64}
        ids.append(end)
        # Each text's chunks, then the end, as places in ``ids``.
        stops = np.cumsum(pc.fill_null(pc.list_value_length(split), 0).to_numpy(zero_copy_only=False))
        places = np.insert(found.indices.to_numpy(), stops, len(chunks))
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        counts = sizes[places]
        after = np.cumsum(counts)
        # An id of the result stands as far from its chunk's first id as it does in the list of distinct chunks.
        shifts = (np.cumsum(sizes) - sizes)[places] - (after - counts)
        flat = np.frombuffer(b"".join(ids), "<u4")[np.repeat(shifts, counts) + np.arange(counts.sum())]
        return flat, np.diff(after[stops + np.arange(len(stops))], prepend=0)
