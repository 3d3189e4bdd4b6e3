"""Language identification of whole texts, span by span.

The scripts of a word's letters narrow down its candidate languages, character n-grams
score them, and the Viterbi algorithm finds the most likely sequence of languages over
all words of a text, where every change of language costs a fixed penalty. A text of
mixed languages thus falls into spans, and its language is the one with most letters.
"""

from __future__ import annotations

import unicodedata
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import count, islice

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopwright.llm.words import mix
from shopwright.llm.worker_memory import claim

UNKNOWN = "und"
BUCKETS = 1 << 15
SWITCH_PENALTY = 12.0
# A worker's memory follows from these, and not from the number of texts.
TEXTS_AT_A_TIME = 1024
TABLE_CELLS = 1 << 17  # words that go through the algorithm at a time
RULED_OUT = -30.0  # score of a language that is not written in a word's script
#: First and last code point of the letters of each script told apart; others count as one.
SCRIPTS = {
    "latin": [(0x41, 0x24F), (0x1E00, 0x1EFF)],
    "greek": [(0x370, 0x3FF), (0x1F00, 0x1FFF)],
    "cyrillic": [(0x400, 0x52F)],
    "armenian": [(0x530, 0x58F)],
    "hebrew": [(0x590, 0x5FF)],
    "arabic": [(0x600, 0x6FF), (0x750, 0x77F)],
    "devanagari": [(0x900, 0x97F)],
    "thai": [(0xE00, 0xE7F)],
    "kana": [(0x3040, 0x30FF)],
    "han": [(0x3400, 0x4DBF), (0x4E00, 0x9FFF)],
    "hangul": [(0x1100, 0x11FF), (0xAC00, 0xD7AF)],
}
_NAMES = [*SCRIPTS, "other"]


def script_of(letter: str) -> int:
    """The number of a letter's script."""
    point = ord(letter)
    for number, ranges in enumerate(SCRIPTS.values()):
        if any(first <= point <= last for first, last in ranges):
            return number
    return len(SCRIPTS)


def spell(word: str) -> str:
    """The letters of a word, in lower case."""
    if not word.isascii():
        word = unicodedata.normalize("NFC", word)
    word = word.strip(",.!?").lower()
    return word if word.isalpha() else "".join(filter(str.isalpha, word))


def hashed_grams(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """All runs of 2 to 4 characters of framed words: the word's number and a hash bucket."""
    codes = np.frombuffer("".join([f"^{w}$" for w in words]).encode("utf-32-le", "replace"), "<u4")
    word = np.repeat(np.arange(len(words)), [len(w) + 2 for w in words])
    owners, buckets, run = [], [], codes.astype(np.uint64)
    for size in (2, 3, 4):
        run = run[: len(codes) - size + 1] * np.uint64(0x100000001B3) + codes[size - 1 :]
        inside = word[: len(run)] == word[size - 1 :]
        owners.append(word[: len(run)][inside])
        buckets.append((mix(run[inside] + np.uint64(size)) % np.uint64(BUCKETS)).astype(np.int64))
    return np.concatenate(owners), np.concatenate(buckets)


class LanguageModel:
    """What each language's n-grams and scripts looked like in the labelled texts."""

    def __init__(self, languages: list[str], scores: np.ndarray, barred: np.ndarray):
        """``scores`` by n-gram bucket and ``barred`` by script, for each language."""
        self.languages, self.scores, self.barred = languages, scores, barred
        self.clear()

    @classmethod
    def from_counts(cls, languages: list[str], grams: np.ndarray, scripts: np.ndarray) -> LanguageModel:
        """``grams`` and ``scripts`` count by (bucket or script, language)."""
        smooth = grams + 0.5
        written = scripts / np.maximum(scripts.sum(0), 1) >= 0.01
        written[~written.any(1)] = True  # a script that no language uses rules none out
        scores = np.log(smooth / smooth.sum(0)).astype(np.float32)
        return cls(languages, scores, np.where(written, 0, RULED_OUT).astype(np.float32))

    def __reduce__(self):
        return LanguageModel, (self.languages, self.scores, self.barred)

    def clear(self) -> None:
        """Forget all words met so far."""
        # Row 0 stands for no word, and favours no language.
        self._kept: defaultdict[str, int] = defaultdict(count(1).__next__)
        self._words = np.zeros((1, len(self.languages)), np.float32)
        self._letters = np.zeros(1, np.int32)

    def _learn(self, words: list[str]) -> None:
        """Score the words numbered last."""
        spelled = [spell(w) for w in words]
        lengths = np.array([len(w) for w in spelled], np.int32)
        owner, bucket = hashed_grams(spelled)
        grams = np.bincount(owner, minlength=len(words))
        sums = [np.bincount(owner, column[bucket], len(words)) for column in self.scores.T]
        # Long words count for more, up to a point, since their n-grams overlap.
        scores = np.stack(sums, 1) * (np.minimum(grams, 8) / 2 / grams)[:, None]
        scores += self.barred[[script_of(w[0]) if w else 0 for w in spelled]]
        scores -= scores.max(1, keepdims=True)
        scores[lengths == 0] = 0
        self._words = np.concatenate([self._words, scores.astype(np.float32)])
        self._letters = np.concatenate([self._letters, lengths])

    def _rows(self, texts: list[str | None]) -> list[np.ndarray]:
        """For each text, the row of every word in the table of scores."""
        if len(self._kept) > 300_000:  # bounds the memory; words are scored afresh
            self.clear()
        known = len(self._kept)
        # Text by text, so that the words to keep do not lie scattered among many others.
        rows = [np.fromiter(map(self._kept.__getitem__, (text or "").split()), np.int32) for text in texts]
        new = list(islice(reversed(self._kept), len(self._kept) - known))
        if new:
            self._learn(new[::-1])
        return rows

    def label(
        self, texts: list[str | None], penalty: float = SWITCH_PENALTY
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each text, the number of the language and of the letters of every word."""
        labels: list[tuple[np.ndarray, np.ndarray]] = []
        for start in range(0, len(texts), TEXTS_AT_A_TIME):
            labels += self._label(texts[start : start + TEXTS_AT_A_TIME], penalty)
        return labels

    def _label(self, texts: list[str | None], penalty: float) -> list[tuple[np.ndarray, np.ndarray]]:
        rows = self._rows(texts)
        labels = [np.zeros(0, np.int16)] * len(texts)
        # Texts of similar length go through the algorithm side by side.
        by_length: dict[int, list[int]] = {}
        for i, words in enumerate(rows):
            if len(words):
                by_length.setdefault(len(words).bit_length(), []).append(i)
        for bits, own in by_length.items():
            together = max(1, TABLE_CELLS >> bits)
            for start in range(0, len(own), together):
                some = own[start : start + together]
                found = _viterbi([self._words[rows[i]] for i in some], penalty)
                for i, label in zip(some, found, strict=True):
                    labels[i] = label
        return [(label, self._letters[words]) for label, words in zip(labels, rows, strict=True)]


def _viterbi(texts: list[np.ndarray], penalty: float) -> list[np.ndarray]:
    """The best sequence of languages for the word scores of each text."""
    lengths = np.array([len(t) for t in texts])
    steps, each = lengths.max(), np.arange(len(texts))
    scores = np.zeros((steps, len(texts), texts[0].shape[1]), np.float32)
    for i, text in enumerate(texts):
        scores[: len(text), i] = text
    # How far each language lies behind the best one, before each word.
    behind = np.zeros((steps + 1, *scores.shape[1:]), np.float32)
    for t in range(steps):
        now = np.maximum(behind[t], -penalty)
        now += scores[t]
        np.subtract(now, now.max(1, keepdims=True), out=behind[t + 1])
    leader = behind.argmax(2)
    switched = behind < -penalty
    path = np.empty((steps, len(texts)), np.int16)
    now = leader[steps]
    for t in range(steps - 1, -1, -1):
        path[t] = now
        # Where a text has ended, its best language stays the best.
        now = np.where(switched[t, each, now], leader[t], now)
    return [path[: len(text), i] for i, text in enumerate(texts)]


def fit_languages(
    documents: DataFrame, usable: Column, per_language: int = 400,
    id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
) -> LanguageModel:
    """Learn from up to ``per_language`` labelled texts of each language.

    Only rows for which ``usable`` holds, with a language and a text, are learned from.
    The sample is drawn by a hash of the id, so it is the same in every run. Needs at least
    one such row to know any language.
    """
    labelled = documents.filter(
        usable & F.col(lang_col).isNotNull() & (F.col(lang_col) != UNKNOWN) & F.col(text_col).isNotNull()
    )
    # Ids are ranked first, so that only the chosen texts are moved. Hashes have to lie below a bound
    # that leaves about four times the sample, however many texts a language has.
    sizes = dict(map(tuple, labelled.groupBy(lang_col).count().collect()))
    bounds = F.create_map(*[
        F.lit(x) for lang, n in sizes.items() for x in (lang, int(min(1, 4 * per_language / n) * (2**64 - 1)) - 2**63)
    ]) if sizes else F.create_map()
    draw = F.row_number().over(
        Window.partitionBy("lang").orderBy(F.xxhash64("id"), "id")
    )
    chosen = (
        labelled.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"))
        .filter(F.xxhash64("id") <= F.try_element_at(bounds, F.col("lang")))
        .withColumn("n", draw).filter(F.col("n") <= per_language).select("id")
    )
    sample = labelled.select(
        F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang")
    ).join(F.broadcast(chosen), "id", "left_semi")

    def count_grams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang").text:
                counts = Counter(w for text in texts for w in map(spell, text.split()) if w)
                words, n = list(counts), np.array(list(counts.values()))
                owner, bucket = hashed_grams(words)
                grams = np.bincount(bucket, n[owner], BUCKETS)
                scripts = np.bincount([script_of(w[0]) for w in words], n, len(_NAMES))
                both = np.concatenate([grams, scripts])
                at = np.flatnonzero(both)
                yield pd.DataFrame({"lang": lang, "at": at, "n": both[at].astype(np.int64)})

    counts = (
        sample.select("lang", "text").mapInPandas(count_grams, "lang string, at long, n long")
        .groupBy("lang", "at").agg(F.sum("n").alias("n")).toPandas()
    )
    languages = sorted(counts["lang"].unique())
    table = np.zeros((BUCKETS + len(_NAMES), len(languages)))
    table[counts["at"], np.searchsorted(languages, counts["lang"])] = counts["n"]
    return LanguageModel.from_counts(languages, table[:BUCKETS], table[BUCKETS:])


def identify_languages(
    documents: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return (id, lang_pred, score, spans) for every row, whatever its length.

    ``spans`` lists the (lang, words) of each run of words in one language; words without
    letters belong to the run they stand in. ``lang_pred`` is the language with most
    letters, the first by name of equals, and ``score`` its share of all letters. A null
    text or one without letters is ``und``, with score 0 and no spans. Repeated rows get
    the same answer. No other column is read.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def identify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = shared.value
        claim(known)
        names = known.languages
        for batch in batches:
            for start in range(0, len(batch), 8192):
                part = batch.iloc[start : start + 8192]
                texts = [t if isinstance(t, str) else None for t in part["text"]]
                out = []
                for found, letters in known.label(texts) if names else [((), np.zeros(0))] * len(texts):
                    total = letters.sum()
                    if not total:
                        out.append((UNKNOWN, 0.0, []))
                        continue
                    share = np.bincount(found, letters, len(names))
                    ends = np.flatnonzero(np.r_[found[1:] != found[:-1], True])
                    words = np.diff(np.r_[-1, ends])
                    spans = [{"lang": names[found[e]], "words": int(n)} for e, n in zip(ends, words, strict=True)]
                    out.append((names[share.argmax()], float(share.max() / total), spans))
                columns = dict(zip(("lang_pred", "score", "spans"), zip(*out, strict=True), strict=True))
                yield pd.DataFrame({"id": part["id"].to_numpy(), **columns})

    rows = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    schema = f"id {kind}, lang_pred string, score double, spans array<struct<lang: string, words: int>>"
    return rows.mapInPandas(identify, schema).withColumnRenamed("id", id_col)
