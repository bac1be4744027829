"""Corpus operators against brute force, exact round trips and held-out accuracy; odd rows and empty tables."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from kantor.llm import bpe, exact_copies, language, licenses, links, near_texts, near_vectors, packing, queries, rans, toxicity
from kantor.llm.fragments import read_tokenizer

SCHEMA = "doc_id long, text string, n_links string, row string, length string"  # clashing names among the further columns
ODD = [None, "", " ", "a", "a", "naïve 日本 text's  \n\n\tend ", "<|endoftext|> x", "İ Σς ́a", "word " * 3000, "x" * 20000]


def _docs(spark, texts):
    return spark.createDataFrame([(i, t, "x", "x", "x") for i, t in enumerate(texts)], SCHEMA)


def _stored(docs, scratch):
    docs.write.mode("overwrite").parquet(f"{scratch}/docs")
    return docs.sparkSession.read.parquet(f"{scratch}/docs")


def _library(name):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def test_ids_and_text_equal_the_library(spark):
    library, json = _library(queries.BYTE_TOKENIZER), read_tokenizer(None, queries.BYTE_TOKENIZER)
    rnd = random.Random(1)
    parts = ["'s", "'", " ", "\n", "\xa0", "é", "foo", "12", "!", "<|endoftext|>", "日", "\x1c", "́", "😀"]
    texts = ODD + ["".join(rnd.choice(parts) for _ in range(9)) for _ in range(2000)]
    rows = bpe.decode_ids(bpe.encode_texts(_docs(spark, texts), json), json).collect()
    assert len(rows) == len(texts)
    for row in rows:
        ids = library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert bytes(row.ids) == np.array(ids, "<u4").tobytes() and row.text == library.decode(ids, skip_special_tokens=False)


def test_token_files_round_trip_and_notice_damage(spark, scratch):
    library = _library(queries.BYTE_TOKENIZER)
    rans.write_token_files(_docs(spark, ODD), scratch, read_tokenizer(None, queries.BYTE_TOKENIZER))
    start = 0
    for row in rans.read_token_files(spark, scratch).orderBy("doc_id").collect():
        ids = np.array([*library.encode(ODD[row.doc_id] or "", add_special_tokens=False).ids, 2], "<u4")
        assert (row.start, row.n_tokens, zlib.crc32(row.ids)) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    coder = rans.Coder(rans.scale_frequencies(np.array([1, 5]), np.array([3, 1])))
    ids = np.random.default_rng(1).choice(np.array([1, 1, 1, 5], np.uint32), 150_000)
    block = coder.encode(ids)
    assert (coder.decode(block) == ids).all()
    with pytest.raises(ValueError, match="damaged"):
        coder.decode(block[:-1] + bytes([block[-1] ^ 1]))


def test_packing_is_gapless_and_tight(spark):
    pieces = packing.cut_into_pieces(_docs(spark, ODD), read_tokenizer(None, queries.WORD_TOKENIZER), capacity=64)
    library = _library(queries.WORD_TOKENIZER)
    ids = {}
    for row in pieces.orderBy("doc_id", "piece").collect():
        ids[row.doc_id] = ids.get(row.doc_id, b"") + bytes(row.ids)
    assert ids == {i: np.array([*library.encode(t or "", add_special_tokens=False).ids, 1], "<u4").tobytes() for i, t in enumerate(ODD)}
    lengths = [random.Random(2).randint(1, 64) for _ in range(3000)] + [None, 0, 65]
    rows = packing.pack(spark.createDataFrame([(i, n) for i, n in enumerate(lengths)], "piece long, length long"), 64).collect()
    assert len(rows) == len(lengths) and sum(r.sequence_id is None for r in rows) == 3
    sequences: dict = {}
    for r in sorted((r for r in rows if r.sequence_id is not None), key=lambda r: r.offset):
        assert sequences.get(r.sequence_id, 0) == r.offset
        sequences[r.sequence_id] = r.offset + r.length
    assert max(sequences.values()) <= 64 and len(sequences) <= 1.02 * sum(n for n in lengths[:-3]) / 64 + 1


def test_exact_duplicates_with_colliding_digests_and_later_arrivals(spark, scratch):
    texts = ["a b", "ab", "a  b", None, "", "\t", "c", "b a", "ab"]
    docs = _stored(_docs(spark, texts), scratch)
    for digest in (exact_copies.sha256, lambda text: F.lit("same")):
        found = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact_copies.exact_duplicates(docs, digest=digest).collect()}
        assert found == {0: (2, 4, False), 1: (2, 4, False), 2: (2, 4, True), 8: (2, 4, False), 3: (5, 3, False), 4: (5, 3, False),
                         5: (5, 3, True), 6: (6, 1, True), 7: (7, 1, True)}
    assert exact_copies.exact_duplicates(_stored(_docs(spark, []), f"{scratch}/none")).count() == 0


def test_exact_duplicates_over_three_deliveries(spark, scratch):
    """Each call adds files, one repeats an old one; colliding digests are told apart by contents of all files."""
    rnd = random.Random(4)
    texts = [rnd.choice(["a", "a ", " a", "b", "b b", "c", "", None, "d" * rnd.randint(1, 3)]) for _ in range(90)]
    files = []
    for n in range(3):
        folder = f"{scratch}/part {n}"
        spark.createDataFrame([(i, texts[i]) for i in range(30 * n, 30 * n + 30)], "doc_id long, text string").coalesce(1).write.parquet(folder)
        files.append(folder)
    for name, digest in (("sha", exact_copies.sha256), ("few", lambda text: F.substring(F.sha2(text, 256), 1, 0))):
        for n, delivered in enumerate([files[:1], files[:2], files[2:]], 1):
            found = exact_copies.exact_duplicates(spark.read.parquet(*delivered), state_dir=f"{scratch}/{name}", digest=digest).collect()
            groups = {}
            for i, text in enumerate(texts[:30 * n]):
                groups.setdefault("".join((text or "").split()), []).append((-len(text or ""), i))
            expected = {i: (min(group)[1], len(group), i == min(group)[1]) for group in groups.values() for _, i in group}
            assert len(found) == 30 * n and {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in found} == expected


def test_copies_save_their_state_as_one_log_of_changes_for_each_partition(spark, scratch):
    exact_copies.exact_duplicates(_stored(_docs(spark, ["a", "a ", "b"]), f"{scratch}/docs"), state_dir=f"{scratch}/state")
    saved = [name for _, _, names in os.walk(f"{scratch}/state/progress/state/0") for name in names if not name.startswith(".")]
    assert any(name.endswith(".changelog") for name in saved)
    assert not any(name.endswith((".zip", ".sst")) for name in saved)


def _shingles(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1 if words else 0))}


@pytest.mark.parametrize("block_bytes", [links.BLOCK_BYTES, 2000])
def test_near_duplicate_texts_match_brute_force(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(links, "BLOCK_BYTES", block_bytes)
    rnd, texts = random.Random(3), [*ODD[:6], "A, b!", "a b"]
    for _ in range(12):
        words = [str(rnd.randrange(10 ** 6)) for _ in range(80)]
        for _ in range(8):
            texts.append(" ".join(w if rnd.random() > 0.012 else "new" for w in words))
    sets = [_shingles(t) for t in texts]
    expected = dict.fromkeys(range(len(texts)), 0)
    for a, b in combinations(range(len(texts)), 2):
        if sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
            expected[a] += 1
            expected[b] += 1
    rows = near_texts.near_duplicate_texts(_docs(spark, texts)).collect()
    assert {r.doc_id: r.n_links for r in rows} == expected
    assert all(r.kept == (r.doc_id == r.component_id) for r in rows)


@pytest.mark.parametrize("signature_bits", [near_vectors.SIGNATURE_BITS, 64])
def test_near_duplicate_vectors_match_brute_force(spark, monkeypatch, signature_bits):
    monkeypatch.setattr(near_vectors, "SIGNATURE_BITS", signature_bits)
    rng = np.random.default_rng(5)
    centres = rng.standard_normal((20, 16))
    vectors = [(centres[i % 20] + 0.2 * rng.standard_normal(16)).tolist() for i in range(200)]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [float("inf")] * 16, vectors[0], [1.0]]
    rows = [(i, v, "x") for i, v in enumerate(vectors + odd)]
    found = near_vectors.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, node string")).collect()
    unit = np.array([*vectors, vectors[0]])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    expected = (unit @ unit.T >= 0.9).sum(axis=1) - 1
    got = {r.vec_id: r.n_links for r in found}
    assert [got[i] for i in [*range(200), 206]] == expected.tolist()
    assert all(got[i] == 0 for i in (200, 201, 202, 203, 204, 205, 207))


def test_licences(spark):
    texts = [None, "CC BY, cc-by!", "under the GNU General Public License, version 3. All rights reserved", "general public", "Released under the MIT License."]
    docs = _docs(spark, texts)
    found = {r.doc_id: [(f.label, f.start) for f in r.finds] for r in licenses.scan_licenses(docs, licenses.document_frequencies(docs)).collect()}
    assert found == {0: [], 1: [("cc-by", 0), ("cc-by", 2)], 2: [("gpl", 3), ("gpl-3.0", 3), ("reserved", 8)], 3: [], 4: [("mit", 3)]}


def test_licences_equal_a_plain_search(spark):
    rnd = random.Random(8)
    known = licenses.templates()
    texts = [None, "", "rights reserved all rights reserved", "cc " * 40_000 + "by"]
    for _ in range(400):
        parts = [" ".join(w.decode() for w in rnd.choice(known).words) for _ in range(rnd.randint(0, 2))]
        parts += [" ".join(rnd.choices(["cc", "by", "nc", "general", "public", "license", "all", "rights", "reserved", "the", "version", "2"], k=12))]
        rnd.shuffle(parts)
        words = " ".join(parts).split()
        if rnd.random() < 0.3:
            words[rnd.randrange(len(words))] = "changed"
        texts.append(" ".join(words).upper() if rnd.random() < 0.2 else ", ".join(words))
    docs = _docs(spark, texts)
    rows = licenses.scan_licenses(docs, licenses.document_frequencies(docs)).collect()
    assert len(rows) == len(texts)
    for row in rows:
        words = licenses.text_words(texts[row.doc_id])
        expected = Counter((t.label, at + t.mandatory[0], t.phrase) for t in known for at in range(-len(t.words), len(words))
                           if all(0 <= at + i < len(words) and words[at + i] == t.words[i] for i in t.mandatory))
        assert Counter((f.label, f.start, f.phrase) for f in row.finds) == expected
    assert licenses.scan_licenses(_docs(spark, []), {}).count() == 0


def test_languages_on_held_out_documents(spark, mid_dir):
    docs = spark.read.parquet(f"{mid_dir}/documents.parquet")
    found = queries.document_languages(spark, mid_dir).where("held_out").join(docs.select("doc_id", "lang"), "doc_id")
    assert found.where("lang = lang_pred").count() >= 0.97 * found.count()
    odd = language.identify_languages(_docs(spark, [None, "", "12 — …", "the"]), {"en": ["t", "h"]}).orderBy("doc_id").collect()
    assert [r.lang_pred for r in odd] == ["und", "und", "und", "en"]


@pytest.mark.parametrize("counts_at_once", [language.COUNTS_AT_ONCE, 1])
def test_languages_of_foreign_and_letterless_texts(spark, mid_dir, monkeypatch, counts_at_once):
    monkeypatch.setattr(language, "COUNTS_AT_ONCE", counts_at_once)
    profiles = language.learn_profiles(spark.read.parquet(f"{mid_dir}/documents.parquet"))
    texts = [None, "€ 5", "12 — …", "😀", "Сегодня в городе хорошая погода", "今日は天気がいいですね", "xqzk wvjq", "the land of the wind"]
    rows = language.identify_languages(_docs(spark, texts), profiles).orderBy("doc_id").collect()
    assert [(r.lang_pred, r.score) for r in rows[:4]] == [("und", 0.0)] * 4
    assert all(r.score < corpus_pipeline.LEAST_LANGUAGE_SCORE for r in rows[4:7])
    assert rows[7].lang_pred == "en" and rows[7].score > 0.5


def test_toxicity_finds_marked_words_in_new_texts(spark):
    # Texts and the marked word are made up for this test.
    rnd = random.Random(6)
    plain = [" ".join(rnd.choice("the of and sea land wind old new tree stone river bird".split()) for _ in range(60)) for _ in range(400)]
    texts = [t if i % 2 else t.replace(" ", " zork ", 1) for i, t in enumerate(plain)]
    model = toxicity.train(texts[:300], np.array([1 - i % 2 for i in range(300)], np.float32))
    rows = toxicity.score_toxicity(_docs(spark, [*texts[300:], None, ""]), model).orderBy("doc_id").collect()
    right = sum((r.score >= 0.7) == (r.doc_id % 2 == 0) for r in rows[:100])
    assert right >= 95 and all(0 <= r.score < 0.7 for r in rows[100:])


def test_pipeline_keeps_columns_and_packs(spark, small_dir, scratch):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES[2:]):
        stage(spark, docs, small_dir).write.parquet(f"{scratch}/{number}")
        docs = spark.read.parquet(f"{scratch}/{number}")
        assert number == 2 or (docs.columns == columns and docs.count() <= before)
    assert docs.where("sequence_id is null").count() == 0


def test_pipeline_with_columns_of_any_name(spark, small_dir, scratch):
    names = ["file", "row", "_file", "_key", "_row", "_slot", "key", "doc", "given", "_metadata", "sequence_id"]
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").withColumns({name: F.concat(F.lit(name), "doc_id") for name in names})
    plain = spark.read.parquet(f"{small_dir}/documents.parquet")
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        docs.write.parquet(f"{scratch}/{number}")
        plain.write.parquet(f"{scratch}/plain{number}")
        docs, plain = (stage(spark, spark.read.parquet(f"{scratch}/{kind}{number}"), small_dir) for kind in ("", "plain"))
        if number < 4:
            rows = docs.collect()
            assert all(row[name] == f"{name}{row.doc_id}" for row in rows for name in names)
            assert {row.doc_id for row in rows} == {row.doc_id for row in plain.select("doc_id").collect()}
    pieces = packing.pack(spark.createDataFrame([(5, "a", "b")], "length int, _row string, _slot string")).first()
    assert (pieces["_row"], pieces["_slot"], pieces.sequence_id, pieces.offset) == ("a", "b", 0, 0)
    assert docs.count() == plain.count() > 0


def test_pipeline_drops_single_rows_where_ids_are_missing_or_repeated(spark, scratch):
    # Texts and the marked word are made up for this test.
    rnd = random.Random(8)
    plain = [" ".join(rnd.choice("the of and sea land wind old new tree stone river bird".split()) for _ in range(60)) for _ in range(300)]
    rows = [(i, t if i % 2 else t.replace(" ", " zork ", 1), "en") for i, t in enumerate(plain)]
    spark.createDataFrame([(i, 1 - i % 2) for i in range(300)], "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")

    def left(stage, name, more):
        spark.createDataFrame(rows + more, "doc_id long, text string, lang string").write.parquet(f"{scratch}/{name}")
        docs = stage(spark, spark.read.parquet(f"{scratch}/{name}"), scratch)
        return sorted(r.text for r in docs.where("doc_id is null or doc_id = 1000").collect())

    for doc_id in (None, 1000):
        clean = ["the old wind and the sea " * 4 + "tree", "new stone of the river land " * 4 + "bird"]
        for name, stage, bad in (("language", corpus_pipeline.keep_known_languages, "12 — …"), ("toxic", corpus_pipeline.drop_toxic, "the sea zork and the old land"),
                                 ("near", corpus_pipeline.drop_near_copies, clean[0].upper())):
            found = left(stage, f"{name}-{doc_id}", [(doc_id, t, None) for t in [*clean, bad]])
            assert [t.lower() for t in found] == sorted(clean)


def test_pipeline_keeps_unlabelled_texts(spark, scratch):
    texts = [None, "", "12 — …", "the sea", "Сегодня"]
    spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], "doc_id long, text string, lang string").write.parquet(f"{scratch}/docs")
    found = corpus_pipeline.keep_known_languages(spark, spark.read.parquet(f"{scratch}/docs"), scratch)
    assert sorted(r.doc_id for r in found.collect()) == [3, 4]


def test_toxicity_without_texts_of_both_labels(spark, scratch):
    for name, rows in (("none", []), ("clean", [(1, "the sea"), (None, None)])):
        spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{scratch}/{name}/documents.parquet")
        spark.createDataFrame([(1, 0)], "doc_id long, toxic int").write.parquet(f"{scratch}/{name}/labels.parquet")
        assert [(r.score, r.predicted) for r in queries.toxicity_scores(spark, f"{scratch}/{name}").collect()] == [(0.0, 0)] * len(rows)


def test_pipeline_on_an_empty_table(spark, scratch):
    spark.createDataFrame([], "doc_id long, text string, lang string").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0


def test_near_duplicate_texts_without_ids_meet_only_themselves(spark, monkeypatch):
    fetched, fetch = [], near_texts._with_shingles

    def counted(docs, members):
        found = near_texts._first_texts(docs, members)
        fetched.append((found.count(), members.count()))
        return fetch(docs, members)

    monkeypatch.setattr(near_texts, "_with_shingles", counted)
    texts = [f"{' '.join(str(i * 100 + j) for j in range(60))} {end}" for i in range(40) for end in ("a", "b")]
    rows = near_texts.near_duplicate_texts(spark.createDataFrame([(None, t) for t in texts], "doc_id long, text string")).collect()
    assert [r.n_links for r in rows] == [1] * 80 and fetched == [(80, 80)]
