"""Byte-pair encoding and decoding of whole texts.

The encoder never replays merges. For every prefix of a word there is exactly one
token that can end its encoding, so it is found left to right: a suffix
automaton over the vocabulary lists the tokens that end at each position, and a
token is accepted when it is compatible with the last token of the prefix before it.
Back-pointers from the end of the word then give the exact ids.

White space never lies inside a token, so a text is encoded chunk by chunk between
white space, and each worker keeps the ids of chunks it has already seen.
"""

from __future__ import annotations

import json
import unicodedata
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tokenizers import Tokenizer

from shopwright.llm.chunks import FIRST_RARE, ChunkCache
from shopwright.llm.worker_memory import claim

END = "</w>"
_END_MARK = "\0"  # one character standing for END inside the automaton
_NEVER = 1 << 60
_MOST_KEPT = 300_000  # steps and pairs remembered in each worker
_CHUNKS_KEPT = 400_000  # about 60 MB


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in shown else next(spare)) for b in range(256)]


class WordBpe:
    """Encoder and decoder for a vocabulary file with an end-of-word suffix.

    Takes the text of a ``tokenizers`` JSON file whose model is BPE with ``</w>`` word
    ends, lower-casing normalisation and a split pattern.
    """

    def __init__(self, definition: str):
        spec = json.loads(definition)
        vocab, merges = spec["model"]["vocab"], spec["model"]["merges"]
        self._bytes = byte_characters()
        library = Tokenizer.from_str(definition)
        self._normalizer, self._splitter = library.normalizer, library.pre_tokenizer
        self._special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self._special_split = regex.compile(
            "(" + "|".join(map(regex.escape, self._special)) + ")" if self._special else r"(?!)()"
        )
        self._pattern = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        size = 1 + max([*vocab.values(), *self._special.values()])
        texts = [""] * size
        for text, i in [*vocab.items(), *self._special.items()]:
            texts[i] = text
        self.texts = pa.array(texts, pa.string())
        # How each token came to be: the rank of its merge and the two tokens it joined.
        self._born, self._left, self._right = [-1] * size, [0] * size, [0] * size
        self._joined: dict[tuple[int, int], int] = {}
        for rank, (a, b) in enumerate(merges):
            i, a, b = vocab[a + b], vocab[a], vocab[b]
            self._joined[a, b] = rank
            if self._born[i] < 0:
                self._born[i], self._left[i], self._right[i] = rank, a, b
        self._tokens: dict[str, int] = {}
        reachable = set()
        for i in sorted(vocab.values(), key=self._born.__getitem__):
            a, b = self._left[i], self._right[i]
            if self._born[i] < 0 or (
                a in reachable and b in reachable and self._stays_apart(a, b, self._born[i])
            ):
                reachable.add(i)
                text = texts[i]
                self._tokens[text.removesuffix(END) + _END_MARK if text.endswith(END) else text] = i
        self._prefixes = {t[:n] for t in self._tokens for n in range(1, len(t) + 1)}
        self._steps: dict[str, tuple[str, list[tuple[int, int]]]] = {}
        self._pairs: dict[int, bool] = {}

    def _stays_apart(self, a: int, b: int, until: int = _NEVER) -> bool:
        """Whether tokens a and b, side by side, are left unmerged by every merge before ``until``.

        Goes back in time: undo the later of the two merges that made the neighbours
        at the border, and ask of each pair of neighbours whether a merge of that
        pair was due before one of them was used up. Of two merges of one rank the
        left one comes first.
        """
        left_first = False
        while True:
            due = self._joined.get((a, b))
            if due is not None and (due < until or left_first and due == until):
                return False
            born_a, born_b = self._born[a], self._born[b]
            if born_a < 0 and born_b < 0:
                return True
            if born_a > born_b:
                until, left_first, a = born_a, False, self._right[a]
            else:
                until, left_first, b = born_b, True, self._left[b]

    def _step(self, read: str) -> tuple[str, list[tuple[int, int]]]:
        """The automaton's next state, and the tokens that end there, longest first.

        A state is the longest end of the text read so far with which some token
        begins; ``read`` is the state before, and one more character.
        """
        if len(self._steps) >= _MOST_KEPT:
            self._steps.clear()
        state = read
        while state and state not in self._prefixes:
            state = state[1:]
        ends = [state[i:] for i in range(len(state))]
        found = state, [(self._tokens[e], len(e)) for e in ends if e in self._tokens]
        self._steps[read] = found
        return found

    def encode_word(self, word: str) -> list[int]:
        """Ids of one word that the split pattern does not divide."""
        if not (word.isascii() and word.isprintable()):
            word = "".join([self._bytes[b] for b in word.encode("utf-8", "replace")])
        return self._encode_spelled(word)

    def _encode_spelled(self, word: str) -> list[int]:
        """Ids of a word in which a printable character stands for each byte."""
        steps, pairs = self._steps, self._pairs
        state, last, back = "", [-1], [0]
        for end, character in enumerate(word + _END_MARK, 1):
            state, matches = steps.get(state + character) or self._step(state + character)
            chosen = start = -1
            for token, length in matches:
                start = end - length
                if not start:
                    chosen = token
                    break
                before = last[start]
                if before < 0:
                    continue
                key = before << 32 | token
                fits = pairs.get(key)
                if fits is None:
                    if len(pairs) >= _MOST_KEPT:
                        pairs.clear()
                    fits = pairs[key] = self._stays_apart(before, token)
                if fits:
                    chosen = token
                    break
            last.append(chosen)
            back.append(start)
        ids, end = [], len(last) - 1
        while end:
            ids.append(last[end])
            end = back[end]
        return ids[::-1]

    def encode_chunk(self, chunk: str) -> bytes:
        """Ids of a text without white space, as little-endian 32-bit integers."""
        word = chunk.rstrip(",.")
        if word.isascii() and word.isalpha():  # the common case, in which no rule below applies
            ids = self.encode_word(word.lower())
            if len(word) < len(chunk):
                ids += self.encode_word(chunk[len(word) :])
            return array("I", ids).tobytes()
        ids = []
        for part in self._special_split.split(chunk):
            if part in self._special:
                ids.append(self._special[part])
            elif part and max(part) >= FIRST_RARE:
                # What is a letter depends on the Unicode version, so the library's own is asked.
                for word, _ in self._splitter.pre_tokenize_str(self._normalizer.normalize_str(part)):
                    ids += self._encode_spelled(word)
            elif part:
                # A capital sigma becomes a plain small one, wherever it stands.
                lowered = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
                for word in self._pattern.findall(lowered):
                    ids += self.encode_word(word)
        return array("I", ids).tobytes()

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Texts of lists of ids: the vocabulary's own texts, joined by a space."""
        words = self.texts.take(ids.values)
        return pc.binary_join(pa.ListArray.from_arrays(ids.offsets, words), " ")


_CODERS: dict[str, tuple[WordBpe, ChunkCache]] = {}  # one for each vocabulary, in each worker


def _coder(definition: str) -> tuple[WordBpe, ChunkCache]:
    if definition not in _CODERS:
        bpe = WordBpe(definition)
        _CODERS[definition] = bpe, ChunkCache(
            lambda chunks, _: [bpe.encode_chunk(c) for c in chunks], _CHUNKS_KEPT
        )
    return _CODERS[definition]


def encode_and_decode(
    documents: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return (id, ids array<int>, decoded string) for every row.

    ``vocabulary`` is the text of the vocabulary file; it has a fixed size and goes to
    each worker once. A null or empty text has no ids and decodes to ''. Repeated rows
    are encoded alike. Other columns of ``documents`` are not read.
    """
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe, cache = _coder(shared.value)
        claim(cache)
        for batch in batches:
            for start in range(0, batch.num_rows, 512):  # bounds what one step holds
                part = batch.slice(start, 512)
                packed = cache.encode(part.column(1).to_pylist())
                ends = np.cumsum([0, *map(len, packed)]) // 4
                ids = pa.ListArray.from_arrays(
                    pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(packed), "<i4"))
                )
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), ids, bpe.decode(ids)], ["id", "ids", "decoded"]
                )

    rows = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    out = T.StructType(
        [
            T.StructField("id", rows.schema["id"].dataType),
            T.StructField("ids", T.ArrayType(T.IntegerType())),
            T.StructField("decoded", T.StringType()),
        ]
    )
    return rows.mapInArrow(code, out).withColumnRenamed("id", id_col)
