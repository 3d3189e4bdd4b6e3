"""Token-id files: whole corpora of ids in patched frame-of-reference blocks.

A file is a Parquet table with one row for each page, and a page holds the ids of whole
documents in ascending document order, cut into blocks of ``BLOCK`` ids. A block stores
its smallest id once and the distances from it in as many bits as a given share of them
needs; the upper bits of the few larger distances go to the page's exception list.
``block_starts`` says where each block begins, so a reader can go straight to one.

Writing needs one shuffle (texts by ranges of ids) and reading none. Parquet commits a
task's pages only when it has ended, so a lost executor leaves no half-written page.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from itertools import accumulate
from string import punctuation

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shopwright.llm.chunks import FIRST_RARE, ChunkCache
from shopwright.llm.worker_memory import claim

BLOCK = 1024
PAGE_DOCUMENTS = 256
#: So much text is encoded together, but whole pages, so that words it repeats are looked up once.
GROUP_BYTES = 8 * 1024 * 1024

PAGE_SCHEMA = """part int, page int, start long, doc_ids array<long>, lengths array<int>,
    bases array<int>, widths array<int>, block_starts array<int>, packed binary,
    exception_at binary, exception_high binary"""


def _lanes(width: int) -> Iterator[tuple[int, int, int]]:
    """Of each of 64 values packed side by side: its number, 64-bit word and shift."""
    for i in range(64):
        yield i, i * width >> 6, i * width & 63


def pack_blocks(ids: np.ndarray, share: float = 0.99) -> dict[str, np.ndarray | bytes]:
    """Pack unsigned 32-bit ids into blocks; ``share`` of each block's ids fit its width."""
    count = -(-len(ids) // BLOCK)
    blocks = np.empty((count, BLOCK), np.uint64)
    blocks.flat[: len(ids)] = ids
    blocks.flat[len(ids) :] = ids[-1] if len(ids) else 0
    bases = blocks.min(1)
    blocks -= bases[:, None]
    ranked = np.partition(blocks.astype(np.uint32), int(share * (BLOCK - 1)), axis=1)
    largest = ranked[:, int(share * (BLOCK - 1))]
    widths = np.ceil(np.log2(largest.astype(np.float64) + 1)).astype(np.int64)
    high = blocks >> widths.astype(np.uint64)[:, None]
    at = np.flatnonzero(high)
    starts = np.cumsum(np.r_[0, widths * (BLOCK // 8)])
    packed = np.zeros(starts[-1] // 8, np.uint64)
    for width in np.unique(widths[widths > 0]).tolist():
        own = np.flatnonzero(widths == width)
        low = (blocks[own] & np.uint64((1 << width) - 1)).reshape(-1, 64).T.copy()
        words = np.zeros((width, low.shape[1]), np.uint64)
        for i, word, shift in _lanes(width):
            words[word] |= low[i] << np.uint64(shift)
            if shift + width > 64:
                words[word + 1] |= low[i] >> np.uint64(64 - shift)
        places = starts[own][:, None] // 8 + np.arange(width * BLOCK // 64)
        packed[places.ravel()] = words.T.ravel()
    return {
        "bases": bases,
        "widths": widths,
        "block_starts": starts[:-1],
        "packed": packed.astype("<u8").tobytes(),
        "exception_at": at.astype("<u4").tobytes(),
        "exception_high": high.flat[at].astype("<u4").tobytes(),
    }


def unpack_blocks(
    size: int, bases: np.ndarray, widths: np.ndarray, starts: np.ndarray,
    packed: bytes, exception_at: bytes, exception_high: bytes,
) -> np.ndarray:
    """The ``size`` ids that ``pack_blocks`` packed."""
    source = np.frombuffer(packed, "<u8")
    blocks = np.zeros((len(bases), BLOCK), np.uint64)
    for width in np.unique(widths[widths > 0]).tolist():
        own = np.flatnonzero(widths == width)
        places = starts[own][:, None] // 8 + np.arange(width * BLOCK // 64)
        words = source[places.ravel()].reshape(-1, width).T.copy()
        low = np.empty((64, words.shape[1]), np.uint64)
        for i, word, shift in _lanes(width):
            low[i] = words[word] >> np.uint64(shift)
            if shift + width > 64:
                low[i] |= words[word + 1] << np.uint64(64 - shift)
        blocks[own] = (low & np.uint64((1 << width) - 1)).T.reshape(-1, BLOCK)
    at = np.frombuffer(exception_at, "<u4")
    high = np.frombuffer(exception_high, "<u4").astype(np.uint64)
    blocks.flat[at] |= high << widths[at // BLOCK].astype(np.uint64)
    blocks += bases.astype(np.uint64)[:, None]
    return blocks.ravel()[:size].astype("<u4")


class ChunkEncoder:
    """Encodes texts without white space by the ``tokenizers`` library.

    Most are a word of letters, with or without punctuation behind it. All new words are
    encoded as one long text and told apart by the tokens that end a word.
    """

    def __init__(self, definition: str):
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        self._ends_word = np.zeros(1 + max(vocabulary.values()), bool)
        self._ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True

    def _each(self, texts: list[str]) -> dict[str, bytes]:
        found = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return {t: np.array(e.ids, "<u4").tobytes() for t, e in zip(texts, found, strict=True)}

    def _words(self, words: list[str]) -> dict[str, bytes]:
        found = self._tokenizer.encode_batch_fast([" ".join(words)], add_special_tokens=False)
        ids = np.array(found[0].ids, "<u4")
        ends = (4 * (np.flatnonzero(self._ends_word[ids]) + 1)).tolist()
        if len(ends) != len(words):  # the library divides some word, as it may with rare letters
            return self._each(words)
        packed = ids.tobytes()
        return {w: packed[s:e] for w, s, e in zip(words, [0, *ends], ends, strict=False)}

    def __call__(self, chunks: list[str], known: dict[str, bytes]) -> list[bytes]:
        """The ids of each chunk; ``known`` has those of chunks met before."""
        # Rare letters may be divided, or no letters to the library, and are left in their chunk;
        # so is a capital I with a dot, which gets an accent that is no letter.
        stems = [chunk.rstrip(punctuation) for chunk in chunks]
        words = [
            (lower if stem.isascii() else stem if max(stem) < FIRST_RARE else "") if lower.isalpha() else ""
            for stem, lower in zip(stems, map(str.lower, stems), strict=True)
        ]
        rests = [chunk[len(word) :] for chunk, word in zip(chunks, words, strict=True)]
        of_word = {word: known.get(word) for word in set(words)}
        of_word |= self._words([w for w, ids in of_word.items() if w and ids is None]) | {"": b""}
        of_rest = self._each(list(set(rests) - {""})) | {"": b""}
        return [of_word[word] + of_rest[rest] for word, rest in zip(words, rests, strict=True)]


_CACHES: dict[str, ChunkCache] = {}  # one for each vocabulary, in each worker


def _cache(definition: str) -> ChunkCache:
    if definition not in _CACHES:
        _CACHES[definition] = ChunkCache(ChunkEncoder(definition))
    return _CACHES[definition]


def write_token_files(
    documents: DataFrame, vocabulary: str, path: str, end_id: int,
    id_col: str = "doc_id", text_col: str = "text",
) -> None:
    """Write the ids of every text, each followed by ``end_id``, in ascending ``id_col`` order.

    ``vocabulary`` is the text of a ``tokenizers`` file whose tokens mark word ends by ``</w>``
    and whose split pattern keeps letters apart from other characters. A null or empty text
    is written as its end id alone; rows are never dropped, repeated ids included. An empty table gives a table without pages.
    """
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)
    end = np.array([end_id], "<u4").tobytes()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache, start, page = _cache(shared.value), 0, 0
        part = TaskContext.get().partitionId()
        claim(cache)
        for batch in batches:
            pages = max(1, batch.num_rows * GROUP_BYTES // max(1, batch.nbytes) // PAGE_DOCUMENTS)
            for group in range(0, batch.num_rows, pages * PAGE_DOCUMENTS):
                rows = batch.slice(group, pages * PAGE_DOCUMENTS)
                coded, lengths = cache.encode_column(rows.column(1), end)
                stops = np.r_[0, np.cumsum(lengths)]
                for first in range(0, rows.num_rows, PAGE_DOCUMENTS):
                    last = min(first + PAGE_DOCUMENTS, rows.num_rows)
                    ids = coded[stops[first] : stops[last]]
                    row = {
                        "part": part, "page": page, "start": start,
                        "doc_ids": rows.column(0)[first:last].to_pylist(), "lengths": lengths[first:last],
                    } | pack_blocks(ids)
                    yield pa.RecordBatch.from_pylist([row], schema=_PAGE_ARROW)
                    start, page = start + len(ids), page + 1

    (
        documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
        .repartitionByRange("id")
        .sortWithinPartitions("id")
        .mapInArrow(write, PAGE_SCHEMA)
        .write.option("compression", "zstd").parquet(path)
    )


_INTS = pa.list_(pa.int32())
_PAGE_ARROW = pa.schema(
    [
        ("part", pa.int32()), ("page", pa.int32()), ("start", pa.int64()),
        ("doc_ids", pa.list_(pa.int64())), ("lengths", _INTS), ("bases", _INTS),
        ("widths", _INTS), ("block_starts", _INTS), ("packed", pa.binary()),
        ("exception_at", pa.binary()), ("exception_high", pa.binary()),
    ]
)


def read_token_digests(spark: SparkSession, path: str) -> DataFrame:
    """Read the files back: (doc_id, start, n_tokens, ids_crc32) for every document.

    ``start`` counts the ids of all documents before this one; ``ids_crc32`` is taken over
    the ids as little-endian 32-bit integers.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                page = {n: batch.column(n)[row] for n in batch.schema.names}
                lengths = page["lengths"].values.to_numpy()
                ids = unpack_blocks(
                    int(lengths.sum()),
                    *(page[n].values.to_numpy() for n in ("bases", "widths", "block_starts")),
                    *(page[n].as_py() for n in ("packed", "exception_at", "exception_high")),
                )
                ends = np.cumsum(lengths)
                view = memoryview(ids.tobytes())
                sums = [
                    zlib.crc32(view[4 * (e - n) : 4 * e])
                    for e, n in zip(ends.tolist(), lengths.tolist(), strict=True)
                ]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([page["part"].as_py()] * len(lengths), pa.int32()),
                        page["doc_ids"].values,
                        pa.array(page["start"].as_py() + ends - lengths, pa.int64()),
                        pa.array(lengths, pa.int64()),
                        pa.array(sums, pa.int64()),
                    ],
                    ["part", "doc_id", "start", "n_tokens", "ids_crc32"],
                )

    pages = spark.read.schema(PAGE_SCHEMA).parquet(path)
    documents = pages.mapInArrow(
        read, "part int, doc_id long, start long, n_tokens long, ids_crc32 long"
    )
    # One row for each file written: as many as the write had tasks.
    totals = pages.groupBy("part").agg(F.sum(F.expr("aggregate(lengths, 0L, (a, n) -> a + n)")).alias("n"))
    counts = [tuple(r) for r in totals.orderBy("part").collect()]
    before = accumulate((n for _, n in counts), initial=0)
    offsets = spark.createDataFrame(
        [(part, offset) for (part, _), offset in zip(counts, before, strict=False)],
        "part int, offset long",
    )
    return documents.join(F.broadcast(offsets), "part").select(
        "doc_id", (F.col("start") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32"
    )
