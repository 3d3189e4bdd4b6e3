"""Finding license texts and notices inside documents.

Every template is cut into overlapping runs of words, and winnowing keeps the smallest
hash of each window of neighbouring runs. The kept fingerprints form a small inverted
index. Documents are matched against it word by word; where enough fingerprints of a
template fall together, the longest common subsequence of template and text tells how much
of the template is there, and from where to where. Related licenses share most of their
words, so of templates that match in the same place only the best one counts.
"""

from __future__ import annotations

import re
from bisect import bisect
from collections.abc import Iterator
from importlib.resources import files

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopwright.llm.words import HashedWords, mix

RUN_WORDS = 3
WINDOW = 3

GNU = {
    "GPL": ("General", ["1", "2", "3"]),
    "LGPL": ("Lesser General", ["2.1", "3"]),
    "AGPL": ("Affero General", ["3"]),
}
CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-NC": "Attribution-NonCommercial",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}


def _gnu_notices() -> Iterator[tuple[str, list[str]]]:
    published = "as published by the Free Software Foundation"
    for short, (kind, versions) in GNU.items():
        for version in versions:
            name = f"{short}-{version if '.' in version else version + '.0'}"
            yield f"{name} notice", [f"This work is licensed under the GNU {kind} Public License, version {version}."]
            opening = [
                f"This {what} is free software: you can redistribute it and/or modify it under the terms of the GNU {kind} Public License"
                for what in ("program", "library")
            ]
            yield f"{name}-or-later", [
                f"{o} {published}, either version {version} of the License, or (at your option) any later version." for o in opening
            ]
            yield f"{name}-only", [
                wording
                for o in opening
                for wording in (f"{o} {published}, version {version} of the License.", f"{o} version {version} {published}.")
            ]


def _creative_commons_notices() -> Iterator[tuple[str, list[str]]]:
    for short, title in CREATIVE_COMMONS.items():
        for version, scope in {"2.0": "Generic", "2.5": "Generic", "3.0": "Unported", "4.0": "International"}.items():
            yield f"CC-{short}-{version} notice", [
                f"Licensed under CC {short} {version}.",
                f"This work is licensed under a Creative Commons {title} {version} {scope} License.",
            ]


def _whole_texts() -> Iterator[tuple[str, str]]:
    for file in files("shopwright.llm").joinpath("license_texts").iterdir():
        if file.name.endswith(".txt"):
            yield file.name.removesuffix(".txt"), file.read_text(encoding="utf-8")


#: Whole license texts, file headers and notices by name, some in several wordings.
TEMPLATES: dict[str, str | list[str]] = {
    **dict(_whole_texts()),
    **dict(_gnu_notices()),
    **dict(_creative_commons_notices()),
    "MIT notice": "Released under the MIT License.",
    "Apache-1.1 notice": "Licensed under the Apache License, Version 1.1.",
    "Apache-2.0 notice": "Licensed under the Apache License, Version 2.0.",
    "Apache-2.0 header": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
        this file except in compliance with the License. You may obtain a copy of the License at
        http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in
        writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT
        WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
        specific language governing permissions and limitations under the License.""",
    "MPL-2.0 notice": """This Source Code Form is subject to the terms of the Mozilla Public License,
        v. 2.0.""",
}


def _runs(words: np.ndarray) -> np.ndarray:
    """One number for each run of neighbouring words."""
    found = np.zeros(max(len(words) - RUN_WORDS + 1, 0), np.uint64)
    for i in range(RUN_WORDS):
        found = mix(found + words[i : i + len(found)])
    return found


def winnow(runs: np.ndarray) -> np.ndarray:
    """Places of the fingerprints: the smallest run of every window, the last of equals."""
    if not len(runs):
        return np.zeros(0, np.int64)
    windows = np.lib.stride_tricks.sliding_window_view(runs, min(WINDOW, len(runs)))
    last = windows.shape[1] - 1 - windows[:, ::-1].argmin(1)
    return np.unique(np.arange(len(windows)) + last)


def _masks(template: list[int]) -> dict[int, int]:
    """For each word, a number whose bits are the places where the word stands."""
    masks: dict[int, int] = {}
    for place, word in enumerate(template):
        masks[word] = masks.get(word, 0) | 1 << place
    return masks


def best_end(masks: dict[int, int], size: int, words: list[int]) -> tuple[int, int]:
    """How many template words stand in order in the first words, and how many words to take.

    The end is where matched words outweigh missing and inserted ones the most. The longest
    common subsequence is kept as the zero bits of one number.
    """
    free = full = (1 << size) - 1
    best, matched, taken = 0, 0, 0
    for count, word in enumerate(words, 1):
        if mask := masks.get(word):
            met = free & mask
            free = ((free + met) | (free - met)) & full
            found = size - free.bit_count()
            if 3 * found - count > best:
                best, matched, taken = 3 * found - count, found, count
    return matched, taken


class LicenseIndex:
    """The fingerprints of all templates, and where in which template each one stands."""

    def __init__(self, templates: dict[str, str | list[str]]):
        self._hashed = HashedWords()
        wordings = [(n, w) for n, t in sorted(templates.items()) for w in ([t] if isinstance(t, str) else t)]
        self._names = [name for name, _ in wordings]
        self._words = [self._of(wording)[0] for _, wording in wordings]
        self._masks: dict[int, tuple[dict[int, int], dict[int, int]]] = {}  # made when first needed
        posts = []
        for number, words in enumerate(self._words):
            runs = _runs(words)
            places = winnow(runs)
            posts.append(pd.DataFrame({"run": runs[places], "number": number, "place": places}))
        post = pd.concat(posts).sort_values("run", kind="stable")
        self._numbers, self._places = post["number"].to_numpy(), post["place"].to_numpy()
        self._prints, first = np.unique(post["run"].to_numpy(np.uint64), return_index=True)
        self._first = np.append(first, len(post))

    def _of(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of the words that have letters or digits, and their numbers in the text."""
        words = self._hashed.of(text)
        places = np.flatnonzero(words)
        return words[places], places

    def _offsets(self, runs: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """For each template with fingerprints in the text, where it would start, in order."""
        near = np.minimum(np.searchsorted(self._prints, runs), len(self._prints) - 1)
        hits = np.flatnonzero(self._prints[near] == runs)
        first = self._first[near[hits]]
        counts = self._first[near[hits] + 1] - first
        posts = np.arange(counts.sum()) + np.repeat(first - np.cumsum(counts) + counts, counts)
        numbers, starts = self._numbers[posts], np.repeat(hits, counts) - self._places[posts]
        order = np.lexsort((starts, numbers))
        found, begins = np.unique(numbers[order], return_index=True)
        return zip(found.tolist(), np.split(starts[order], begins[1:]), strict=False)

    def _measure(self, number: int, words: np.ndarray, first: int, last: int) -> tuple[int, int, int]:
        """The template words matched between two places, and the first and last place they take."""
        size = len(self._words[number])
        if number not in self._masks:
            template = self._words[number].tolist()
            self._masks[number] = _masks(template), _masks(template[::-1])
        forward, backward = self._masks[number]
        part = words[first:last].tolist()
        _, end = best_end(forward, size, part)
        matched, taken = best_end(backward, size, part[:end][::-1])
        return matched, first + end - taken, first + end - 1

    def find(self, text: str | None, least: float) -> list[tuple[str, float, int, int]]:
        """(license, coverage, start, end) of the best templates found, in characters."""
        words, places = self._of(text)
        runs = _runs(words)
        if not len(runs) or not len(self._prints):
            return []
        found = []
        for number, at in self._offsets(runs):
            size = len(self._words[number])
            # So many words may be missing or inserted; what is left between them holds some fingerprints.
            slack = int(size * (1 / least - 1))
            need = max(1, (size - 5 * slack - 4) // 3)
            ends = np.searchsorted(at, at + slack, "right")
            counts = ends - np.arange(len(at))
            done = 0
            for i in np.flatnonzero(counts >= need).tolist():
                if i < done:
                    continue
                i += int(counts[i : ends[i]].argmax())
                done = int(ends[i])
                first, last = max(0, int(at[i]) - slack), int(at[done - 1]) + size + slack
                matched, start, end = self._measure(number, words, first, last)
                length = end - start + 1
                share = matched / (size + length - matched)
                if matched and share >= least:
                    found.append((3 * matched - size - length, share, self._names[number], start, end))
        if not found:
            return []
        best: list[tuple[int, int, str, float]] = []
        for _, share, name, start, end in sorted(found, key=lambda f: (-f[0], -f[1], f[2], f[3])):
            i = bisect(best, (start,))
            if (i == 0 or best[i - 1][1] < start) and (i == len(best) or end < best[i][0]):
                best.insert(i, (start, end, name, share))
        marks = [m.span() for m in re.finditer(r"\S+", text)]
        return [(name, share, marks[places[s]][0], marks[places[e]][1]) for s, e, name, share in best]


def scan_licenses(
    documents: DataFrame, templates: dict[str, str | list[str]] | None = None, coverage: float = 0.85,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """Return (id, license, coverage, start, end) for every license found in any text.

    ``coverage`` is the share of words that template and text have in common, in order, among
    all words of the template and those inserted between them; case and punctuation do not
    count. A license is reported from the given coverage on. ``start`` and ``end`` are places
    in the text, in characters. One text may hold several; where templates overlap, the one
    that explains the most words is reported. Null and empty texts hold none, and repeated
    rows are reported each. Other columns are not read.
    """
    shared = templates or TEMPLATES

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        index = LicenseIndex(shared)
        for batch in batches:
            rows = [(i, *f) for i, text in zip(batch["id"], batch["text"], strict=True) for f in index.find(text, coverage)]
            yield pd.DataFrame(rows, columns=["id", "license", "coverage", "start", "end"])

    rows = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInPandas(
        scan, f"id {kind}, license string, coverage double, start int, end int"
    ).withColumnRenamed("id", id_col)
