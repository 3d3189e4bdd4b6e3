"""Operators on documents, against brute force, exact round trips and the tokenizer library."""

import hashlib
import os
import random
import tracemalloc
import zlib
from fractions import Fraction
from itertools import islice

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from shopwright.llm import bpe, chunks, exact_dedup, language, licenses, mixing, near_dedup, token_files

VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
needs_vocabulary = pytest.mark.skipif(not os.path.exists(VOCABULARY), reason="no vocabulary file")
ODD = [None, "", " ", "a", "a", "It's É́x 12½ <|endoftext|>Abc\x1f中文😀", "ΣΑΣ İß ﬁ x", "ıİ! aİ- Word&&& ΑΣ, word&.", "word " * 5000, "x" * 9000]


@needs_vocabulary
def test_bpe_equals_the_library(texts):
    random.seed(5)
    parts = ["th", "ing", "er", "'s", "É", "´", "Σ", " ", "\n", "7", "中", "!!", "<|endoftext|>", "on", "_"]
    rows = ODD + ["".join(random.choices(parts, k=12)) for _ in range(300)]
    definition = open(VOCABULARY, encoding="utf-8").read()
    library = Tokenizer.from_str(definition)
    for row in bpe.encode_and_decode(texts(rows), definition).collect():
        ids = library.encode(rows[row.doc_id] or "", add_special_tokens=False).ids
        assert row.ids == ids
        assert row.decoded == library.decode(ids, skip_special_tokens=False)


def scripts_and_punctuation():
    """Made-up texts of random characters from many scripts, old and new, among punctuation."""
    random.seed(8)
    ranges = [(0x21, 0x7F), (0xC0, 0x250), (0x370, 0x530), (0x590, 0x600), (0x620, 0x6FF), (0x900, 0xDFF), (0xE00, 0xEFF),
              (0x1000, 0x10FF), (0x1E00, 0x2000), (0x2100, 0x2200), (0x3040, 0x3100), (0x4E00, 0x4F00), (0xA640, 0xA7FF),
              (0xFB00, 0xFB50), (0x10D00, 0x10E00), (0x11300, 0x11400), (0x1E900, 0x1E960)]
    for n in range(4000):
        low, high = ranges[n % len(ranges)]
        letters = "".join(chr(random.randrange(low, high)) for _ in range(random.randrange(1, 5)))
        yield random.choice(["", "a", "(", "É"]) + letters + random.choice(["", ".", ",", "!?", "x", "'s", " b"])


MANY_SCRIPTS = ["\u09b9\u09df", "\ufb2a.", "\u092a\u0922\u093c,", "\u092a\u095d,", "\u05d0\ufb2a.", *scripts_and_punctuation()]


@needs_vocabulary
def test_both_encoders_agree_with_the_library_in_all_scripts():
    definition = open(VOCABULARY, encoding="utf-8").read()
    library, own, files = Tokenizer.from_str(definition), bpe._coder(definition)[1], token_files._cache(definition)
    wanted = [np.array(library.encode(text, add_special_tokens=False).ids, "<u4").tobytes() for text in MANY_SCRIPTS]
    for encoder in (own, files):
        different = [t for t, a, b in zip(MANY_SCRIPTS, encoder.encode(MANY_SCRIPTS), wanted, strict=True) if a != b]
        assert not different


@needs_vocabulary
def test_columns_are_encoded_like_single_texts():
    definition = open(VOCABULARY, encoding="utf-8").read()
    library, cache = Tokenizer.from_str(definition), token_files.ChunkCache(token_files.ChunkEncoder(definition))
    spaces = [f"a{chr(c)}b" for c in range(0x3001) if chr(c).isspace()]
    for rows in (MANY_SCRIPTS, spaces, [s for s in spaces if not "\x1c" <= s[1] <= "\x1f"], [None, "", " a  b "], []):
        ids, lengths = cache.encode_column(pa.array(rows, pa.string()), np.array([2], "<u4").tobytes())
        wanted = [[*library.encode(text or "", add_special_tokens=False).ids, 2] for text in rows]
        assert lengths.tolist() == list(map(len, wanted))
        assert ids.tolist() == [i for text in wanted for i in text]


def test_a_full_cache_keeps_the_chunks_still_in_use():
    encoded = []

    def encode_all(chunks, known):
        encoded.extend(chunks)
        return [len(chunk).to_bytes(4, "little") for chunk in chunks]

    cache = chunks.ChunkCache(encode_all, limit=3)
    for rows in (["a bb", "ccc a"], ["a dddd", "bb a"], ["bb", None, "a" * 70], ["a dddd"]):
        ids, lengths = cache.encode_column(pa.array(rows))
        assert ids.tolist() == [len(chunk) for text in rows for chunk in (text or "").split()]
        assert lengths.tolist() == [len((text or "").split()) for text in rows]
    assert sorted(encoded) == ["a", "a" * 70, "bb", "ccc", "dddd"]


@needs_vocabulary
def test_token_files_give_back_every_id(spark, texts, tmp_path):
    definition = open(VOCABULARY, encoding="utf-8").read()
    library, path = Tokenizer.from_str(definition), str(tmp_path / "ids")
    token_files.write_token_files(texts(ODD), definition, path, 2)
    start = 0
    for row in token_files.read_token_digests(spark, path).orderBy("doc_id").collect():
        ids = [*library.encode(ODD[row.doc_id] or "", add_special_tokens=False).ids, 2]
        crc = zlib.crc32(np.array(ids, "<u4").tobytes())
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), crc)
        start += len(ids)


@pytest.mark.parametrize("share", [0.5, 0.99, 1.0])
def test_packed_blocks_round_trip(share):
    random = np.random.default_rng(3)
    for ids in ([7], [0] * 3000, random.integers(0, 2**32, 2500), random.zipf(1.3, 5000) % 50_000):
        ids = np.array(ids, np.uint64).astype("<u4")
        packed = token_files.pack_blocks(ids, share)
        assert (token_files.unpack_blocks(len(ids), *packed.values()) == ids).all()


def test_exact_duplicates_of_every_length(texts):
    size = exact_dedup.BLOCK_BYTES
    rows = [None, "", "a", "A", "a", *["b" * n for n in (size - 1, size, size + 1, 5 * size, 5 * size)], "b" * size * 4 + "c" * size]
    found = {r.doc_id: r for r in exact_dedup.exact_duplicates(texts(rows)).collect()}
    plain = [r or "" for r in rows]
    for i, text in enumerate(plain):
        same = [j for j, other in enumerate(plain) if other == text]
        digest = hashlib.sha256(text.encode()).hexdigest()
        assert tuple(found[i]) == (i, max(same), len(same), i == max(same), digest)
    assert exact_dedup.exact_duplicates(texts([])).count() == 0


def test_names_that_meet_are_lengthened(texts):
    rows = [f"text {i % 700}" + "." * (i % 3) * 5000 for i in range(900)]  # far more texts than names of one byte
    passes, unique = [], exact_dedup._names_are_unique
    with pytest.MonkeyPatch.context() as counted:
        counted.setattr(exact_dedup, "_names_are_unique", lambda named: passes.append(1) or unique(named))
        found = exact_dedup.exact_duplicates(texts(rows), name_bytes=1).collect()
    last = {text: i for i, text in enumerate(rows)}
    assert {r.doc_id: r.keep_id for r in found} == {i: last[text] for i, text in enumerate(rows)}
    assert 2 <= len(passes) <= 6


def test_near_duplicates_equal_brute_force(texts):
    random.seed(9)
    rows = [None, "", "too short", "too short!"]
    for _ in range(12):
        base = [str(random.randrange(10_000)) for _ in range(120)]
        rows.append(" ".join(base))
        for edits in (1, 2, 2, 9, 30):
            copy = base[:]
            for at in random.sample(range(120), edits):
                copy[at] = "edited"
            rows.append(" ".join(copy))
    sets = []
    for text in rows:
        words = (text or "").replace("!", "").split()
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    label = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and len(a & b) >= 0.8 * len(a | b):
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    found = {r.doc_id: r.class_id for r in near_dedup.near_duplicates(texts(rows)).collect()}
    assert [found[i] for i in range(len(rows))] == label


def test_near_duplicates_give_back_every_row(texts):
    said = " ".join(map(str, range(40)))
    rows = [(7, said), (7, said), (None, said + "!"), (7, "something else"), (None, None), (3, "short"), (None, "short")]
    found = near_dedup.near_duplicates(texts([(i, t, "x") for i, t in rows])).collect()
    wanted = [(7, 7, 3, True), (7, 7, 3, False), (None, 7, 3, False), (7, 7, 1, True), (None, None, 1, True), (3, 3, 2, True), (None, 3, 2, False)]
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, wanted))


def test_near_duplicates_in_scripts_without_spaces(texts):
    text = "".join(chr(0x4E00 + i * 7 % 3000) for i in range(200))
    found = near_dedup.near_duplicates(texts([text, text[:100] + "\u3042" + text[101:], text[::-1]])).collect()
    assert {r.doc_id: r.class_id for r in found} == {0: 0, 1: 0, 2: 2}


def test_near_duplicates_follow_links_that_bypass_the_centres(texts, monkeypatch):
    monkeypatch.setattr(near_dedup, "CENTRES", 0)
    monkeypatch.setattr(near_dedup, "MEMBERS_PER_BLOCK", 3)
    random.seed(3)
    words = [str(random.randrange(10**6)) for _ in range(400)]
    rows = []
    for chain in range(30):  # each text changes another part of the one before it
        drifting = [f"{chain}x{w}" for w in words]
        for step in range(12):
            drifting[step * 30 : step * 30 + 22] = [f"{chain}y{step}y{i}" for i in range(22)]
            rows.append(" ".join(drifting))
    found = {r.doc_id: r.class_id for r in near_dedup.near_duplicates(texts(rows)).collect()}
    assert found == {i: i - i % 12 for i in range(len(rows))}


def test_registers_agree_as_often_as_the_similarity_says():
    a = np.repeat(np.arange(1, 101, dtype=np.uint64), np.tile([1, 3], 50))
    b = np.repeat(np.arange(21, 131, dtype=np.uint64), 2)
    first, second = near_dedup.signatures([a, b], registers=20_000)
    assert abs((first == second).mean() - near_dedup.probability_jaccard(a, b)) < 0.02


@pytest.mark.parametrize("weights", [
    [7, 2, 1], [1], [5.0, 0.1, 2.2], [0.9, 0.1], [0.9999, 0.0001], [0.5] + [0.5 / 249] * 249, [0.2028] + [0.7972 / 19] * 19,
])
def test_sources_keep_within_a_block_of_their_exact_share(weights):
    slots, total = 30_000, sum(map(Fraction, weights))
    shares = [Fraction(w) / total for w in weights]
    done, whole = [0] * len(weights), mixing.whole_weights(weights)
    plan = mixing.schedule(whole, [slots] * len(whole), [0] * len(whole))
    for now, (source, block, slot, release, deadline) in enumerate(islice(plan, slots)):
        assert now == slot and release <= slot < deadline and block == done[source]
        done[source] += 1
        if slot % 97 == 0 or slot < 1000:
            assert all(abs(n - w * (slot + 1)) < 1 for n, w in zip(done, shares, strict=True))


def test_parts_of_a_schedule_join_without_a_seam():
    weights, sizes = mixing.whole_weights([0.61, 0.3, 0.09]), [100, 900, 40]
    whole = list(mixing.schedule(weights, sizes, [0, 0, 0]))
    starts = mixing.part_starts(weights, sizes, 64)
    assert [row for slot, done in starts for row in islice(mixing.schedule(weights, sizes, done, slot), 64)] == whole
    assert len({row[2] for row in whole}) == sum(sizes)


def test_mixing_places_every_document_once(spark):
    rows = [(i, "x" * (i % 50), None if i % 7 == 0 else f"s{i % 3}") for i in range(500)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = mixing.mix_sources(table, parts=20, block_chars=100).toPandas()
    assert sorted(found.doc_id) == list(range(500))
    assert ((found.release <= found.slot) & (found.slot < found.deadline)).all()
    assert mixing.mix_sources(table.limit(0)).count() == 0


def test_documents_delivered_twice_stay_once(spark):
    rows = [(1, "a b", "en", "s", 3), (1, "a b", "en", "s", 3), (2, "a b", "en", "s", 3), (3, "c", "en", "s", 1), (3, "c", "en", "t", 1)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    kept = corpus_pipeline.drop_exact_copies(spark, table, "").collect()
    assert sorted(r.text for r in kept) == ["a b", "c"]


@needs_vocabulary
def test_encoded_documents_can_be_put_in_mixed_order(spark, tmp_path):
    rows = [(i, "word " * (20_000 if i % 5 else 4_000), "en", f"s{i % 3}", 0) for i in range(40)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    mixed = corpus_pipeline.mix_sources(spark, table, "")
    mixed.write.parquet(str(tmp_path / "mixed"))
    stored = spark.read.parquet(str(tmp_path / "mixed"))
    coded = corpus_pipeline.encode(spark, stored, "").repartition(5).orderBy("part", "row")
    assert [r.doc_id for r in coded.select("doc_id").collect()] == [r.doc_id for r in mixed.select("doc_id").collect()]


def test_stages_keep_documents_without_an_id(spark):
    texts = ["the cat sat on the mat and slept there", None, "the cat sat on the mat and slept there", "quite another text"]
    rows = [(i, t, "en", "s", 9) for i, t in zip([None, 1, 2, None], texts, strict=True)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    named = corpus_pipeline.identify_language(spark, table.unionByName(table.withColumn("doc_id", F.col("doc_id") + 10)), "")
    assert named.filter("doc_id is null").count() == 4 and named.filter("doc_id in (1, 11)").count() == 0
    assert {r.text for r in corpus_pipeline.drop_exact_copies(spark, table, "").collect()} == set(texts)
    assert {r.text for r in corpus_pipeline.drop_near_copies(spark, table, "").collect()} == set(texts)
    assert corpus_pipeline.mix_sources(spark, table.filter("doc_id is null or doc_id = 1"), "").count() == 3


def test_memory_of_labelling_does_not_follow_the_scores_of_all_words():
    scores = np.random.default_rng(0).normal(size=(language.BUCKETS, 12)).astype(np.float32)
    model = language.LanguageModel([f"l{i}" for i in range(12)], scores, np.zeros((len(language.SCRIPTS) + 1, 12), np.float32))
    texts = [" ".join(f"w{(i * j) % 977}" for j in range(200)) for i in range(4096)]  # made up for the test
    model.label(texts[:10])
    tracemalloc.start()
    labels = model.label(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert [len(found) for found, _ in labels] == [200] * 4096
    assert peak < 4096 * 200 * 12 * 4  # the scores of every word alone


def test_languages_and_their_spans(spark):
    words = {"en": "the thing is that this other weather", "de": "der die das nicht eine wir über", "el": "και το της είναι"}
    rows = [(i, lang, " ".join(random.Random(i).choices(text.split(), k=30))) for i in range(20) for lang, text in words.items()]
    labelled = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    model = language.fit_languages(labelled, F.lit(True))
    mixed = "the weather is that thing this other thing is the weather " + "wir nicht eine das über die der nicht wir eine das nicht über die"
    asked = [(0, None), (1, "12 !?"), (2, mixed), (3, "της και το"), (4, "the " * 20_000)]
    found = {r.doc_id: r for r in language.identify_languages(spark.createDataFrame(asked, "doc_id long, text string"), model).collect()}
    assert [found[i].lang_pred for i in (0, 1, 3, 4)] == ["und", "und", "el", "en"]
    assert [(s.lang, s.words) for s in found[2].spans] == [("en", 11), ("de", 14)]


def test_licenses_and_where_they_stand(texts):
    notice = licenses.TEMPLATES["MIT notice"]
    long = " ".join(licenses.TEMPLATES["MIT"].split()).replace("publish, ", "")
    rows = [None, "", "no license here", f"words before. {notice} words after", f"x {long.upper()} y", notice + " z " + notice]
    found = licenses.scan_licenses(texts(rows)).orderBy("doc_id", "start").collect()
    assert [(r.doc_id, r.license) for r in found] == [(3, "MIT notice"), (4, "MIT"), (5, "MIT notice"), (5, "MIT notice")]
    assert rows[3][found[0].start : found[0].end] == notice
    assert rows[4][found[1].start : found[1].end] == long.upper() and 0.9 < found[1].coverage < 1


def test_related_licenses_keep_their_own_names():
    index = licenses.LicenseIndex(licenses.TEMPLATES)
    for name, template in licenses.TEMPLATES.items():
        for wording in [template] if isinstance(template, str) else template:
            text = f"some words before {wording} and after"
            (found,) = index.find(text, 0.85)
            assert found == (name, 1.0, 18, 18 + len(wording.strip()))


def test_part_of_a_license_text_is_not_the_license():
    index = licenses.LicenseIndex(licenses.TEMPLATES)
    mit, gpl = licenses.TEMPLATES["MIT"], licenses.TEMPLATES["GPL-3.0"].split()
    assert index.find(mit[: mit.index("The above copyright")], 0.85) == []
    assert index.find(" ".join(w + " so" * (i % 3 == 0) for i, w in enumerate(mit.split())), 0.85) == []
    ((name, coverage, _, _),) = index.find(" ".join(gpl[:2000] + gpl[2300:]), 0.85)
    assert name == "GPL-3.0" and 0.9 < coverage < 0.95
