"""Corpus operators against brute force, exact round trips and held-out labels, on small rows
that hold nulls, empty texts, repeats and ties. All texts and personal data are made up."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sweepkit.llm import (host_trust, lattice, line_dedup, ngram_join, packing, personal_data, quality,
                          token_files, toxicity, vector_join)

WORDS = [a + b for a in "ka lo mi ru ten vas por sil".split() for b in "na re ti do".split()]
TOKENIZERS = os.environ["TOKENIZER_DIR"]


def sentence(seed, n):
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    near = sentence(1, 200)
    texts = [near, near, near + " more words", near.upper(), "", None, " \n ", "one", "one two", sentence(2, 80),
             "tab\t\n  x's ###, don't <|endoftext|>\x1c! ▁ é 漢字。", "\n".join([sentence(3, 60)] * 3), "9" * 300]
    rows = [(k, t, "en" if k % 3 else None, 7) for k, t in enumerate(texts)] + [(None, "no id here", None, 7), (1, near, "en", 7)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, part int")


def test_token_files_give_back_every_id(spark, docs, tmp_path):
    path = os.path.join(TOKENIZERS, "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    library.encode_special_tokens = True
    token_files.write_token_files(docs, str(tmp_path / "ids"), path, end_id=2)
    start = 0
    texts = {(r.doc_id, zlib.crc32(np.array(library.encode(r.text or "", add_special_tokens=False).ids + [2], "<u4").tobytes()))
             for r in docs.collect()}
    found = sorted(token_files.read_token_files(spark, str(tmp_path / "ids")).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in found] == sorted([r.doc_id for r in found], key=lambda d: -1 if d is None else d)
    for row in found:
        assert row.start == start and (row.doc_id, row.ids_crc32) in texts
        start += row.n_tokens
    assert len(found) == docs.count()


def test_packing_is_gapless_and_tight(docs):
    rows = packing.pack_documents(docs, os.path.join(TOKENIZERS, "word_bpe_49k.json"), capacity=64).collect()
    by_sequence = defaultdict(list)
    for r in rows:
        by_sequence[r.sequence_id].append((r.offset, r.length))
    for places in by_sequence.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 64
    assert len(by_sequence) <= -(-sum(r.length for r in rows) // 64) + 1


def test_packed_pieces_hold_the_ids_of_their_documents(docs):
    path = os.path.join(TOKENIZERS, "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    library.encode_special_tokens = True
    packed = packing.pack_documents(docs, path, capacity=64)
    texts = defaultdict(list)
    for r in sorted(packed.where("doc_id != 1").collect(), key=lambda r: r.start):
        assert len(r.ids) == r.length and len(texts[r.doc_id]) == r.start
        texts[r.doc_id] += r.ids
    assert texts == {r.doc_id: library.encode(r.text or "", add_special_tokens=False).ids + [0]
                     for r in docs.where("doc_id != 1").collect()}
    sums = {(r.sequence_id, r.offset): r.ids_crc32 for r in packing.with_checksums(packed).collect()}
    assert sums == {(r.sequence_id, r.offset): zlib.crc32(np.array(r.ids, "<u4").tobytes()) for r in packed.collect()}


def test_near_duplicate_groups_match_brute_force(spark):
    pick, texts = random.Random(5), []
    for k in range(12):
        base = sentence(100 + k, 60).split()
        for _ in range(4):
            copy = list(base)
            for _ in range(pick.randrange(4)):
                copy[pick.randrange(len(copy))] = pick.choice(WORDS)
            texts.append(" ".join(copy))
    texts += ["", None, "a b", "A B", "a b c"]
    got = {r.doc_id: r.component_id for r in ngram_join.group_near_duplicates(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    sets = [{tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if (w := (t or "").lower().split()) else set() for t in texts]
    root = list(range(len(sets)))
    for _ in sets:
        for a, x in enumerate(sets):
            for b, y in enumerate(sets):
                if x and y and 100 * len(x & y) >= 75 * len(x | y):
                    root[a] = root[b] = min(root[a], root[b])
    assert got == dict(enumerate(root))


def test_vector_links_match_brute_force(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(12, 16))
    rows = [(k, [float(x) for x in base[k % 12] + rng.normal(size=16) * 0.12], k % 2) for k in range(150)]
    rows += [(150, rows[0][1], 0), (151, None, 0), (152, [0.0] * 16, 0), (153, [float("nan")] * 16, 0), (154, rows[0][1], None)]
    got = {r.vec_id: r for r in vector_join.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()}
    units = {k: np.float32(v).astype(float) for k, v, label in rows if k < 151}
    units = {k: v / np.linalg.norm(v) for k, v in units.items()}
    label = {k: l for k, _, l in rows}
    for k in got:
        linked = [j for j in units if k in units and j != k and label[j] == label[k] and units[j] @ units[k] >= 0.98]
        assert got[k].n_links == len(linked)
        assert all(got[j].component_id == got[k].component_id for j in linked)
        assert got[k].kept == (got[k].component_id == k)


def test_lattice_finds_the_same_sums_in_chunks(docs):
    model = os.path.join(TOKENIZERS, "piece_bpe_32k.model")

    def sums(chunk):
        out = defaultdict(float)
        for r in lattice.encode_documents(docs.where("doc_id != 1"), model, chunk).collect():
            assert r.lossless
            out[r.doc_id] += r.score
        return out

    whole, cut = sums(1 << 16), sums(37)
    assert whole.keys() == cut.keys()
    assert all(abs(whole[k] - cut[k]) < 1e-6 for k in whole)


def test_lattice_ids_decode_to_every_text(spark, docs):
    """Also where rows share a doc_id, and where a text has several chunks."""
    model = os.path.join(TOKENIZERS, "piece_bpe_32k.model")
    rows = docs.select("doc_id", "text").unionByName(spark.createDataFrame([(1, sentence(9, 90))], "doc_id long, text string"))

    def listed(df):
        return sorted(map(repr, df.collect()))

    for chunk in (1 << 16, 37):
        assert listed(lattice.decode_documents(lattice.encode_documents(rows, model, chunk), model)) == listed(rows)


def test_later_copies_of_a_passage_go(spark):
    passage = "\n".join(sentence(k, 20) for k in range(3))
    rows = [(1, "first\n" + passage + "\nend one"), (2, "second\n" + passage + "\n\nend two"), (3, sentence(0, 20)), (4, None), (5, "")]
    got = {r.doc_id: r.text for r in line_dedup.drop_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == dict(rows) | {2: "second\n\nend two"}


def test_common_lines_do_not_hide_a_repeated_passage(spark):
    """Every line of the passage first occurs alone, in documents that don't hold the passage."""
    lines = [sentence(k, 20) for k in range(3)]
    rows = [(k, f"{sentence(50 + k, 9)}\n{line}\n{sentence(60 + k, 9)}") for k, line in enumerate(lines)]
    rows += [(8, "\n".join(["eight", *lines])), (9, "\n".join(["nine", *lines, "end"]))]
    got = {r.doc_id: r.text for r in line_dedup.drop_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == dict(rows) | {9: "nine\nend"}


def test_quality_counts_and_verdicts(docs):
    got = {r.doc_id: r for r in quality.judge_quality(docs).collect()}
    assert got[0].n_words == 200 and got[0].kept
    assert got[5].n_words == 0 and got[5].base_failed and not got[5].kept
    assert got[11].n_dup_lines == 2 and got[11].n_repeat_words == 180 and got[11].base_failed


def test_toxicity_on_held_out_rows(spark):
    rows = [(k, sentence(k, 60) + (" vile rotten " if k % 4 == 0 else " mild sunny ") + sentence(-k, 20), int(k % 4 == 0)) for k in range(1, 400)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(table.where("doc_id <= 300"))
    wrong = sum((r.score >= toxicity.THRESHOLD) != r.toxic for r in toxicity.score(table.where("doc_id > 300"), model).collect())
    assert wrong <= 3
    empty = spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string")
    assert all(0 <= r.score <= 1 for r in toxicity.score(empty, model).collect())
    unlabelled = toxicity.train(table.withColumn("toxic", F.lit(None).cast("int")))
    assert all(r.score < toxicity.THRESHOLD for r in toxicity.score(table, unlabelled).collect())


def test_personal_data_patterns():
    text = "a.b@c.de, 1.2.3.4.5.6.7.8 and 300.1.1.1; 4111 1111 1111 1111 or +1 (555) 010-9999."
    assert [(k, text[a:b]) for k, a, b in personal_data.pattern_spans(text)] == [
        ("email", "a.b@c.de"), ("ip", "1.2.3.4"), ("ip", "5.6.7.8"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-9999")]


def test_personal_data_in_texts(spark):
    rows = [(k, f"call +1 (555) 010-{1000 + k} or u{k}@mail.example.com now") for k in range(60)] + [(60, None), (61, "nothing here"), (62, "call 1 (555) 010-9999 now")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r for r in personal_data.find_personal_data(docs).collect()}
    assert got[0].n_phone == got[0].n_email == 1 and got[60].spans == got[61].spans == ""
    clean = {r.doc_id: r.text for r in personal_data.mask_personal_data(docs).collect()}
    assert clean[0] == "call <phone> or <email> now" and clean[60] is None


def test_trust_spreads_over_links(spark):
    link = '<a href="https://{}/x">x</a>'
    rows = [(1, "http://good.com/a", link.format("friend.org")), (2, "http://friend.org/a", None),
            (3, "http://shady.org/", link.format("bad.net")), (4, "http://bad.net/es/1", ""), (5, None, None),
            (6, "http://WWW.example.com/en/1", ""), (7, "http://example.com/en/1?q", "")]
    got = {r.page_id: (r.rule, r.verdict) for r in host_trust.judge_urls(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {1: ("com/", "allow"), 2: (None, "allow"), 3: (None, "block"), 4: ("net/es/", "block"), 5: (None, "allow"),
                   6: ("www.example.com/en/", "allow"), 7: ("example.com/en/", "block")}


def test_distrust_reaches_the_far_end_of_a_chain(spark):
    link = '<a href="//h{}.org/">x</a>'
    rows = [(k, f"https://h{k}.org/", link.format(k + 1)) for k in range(13)]
    rows += [(13, "https://h13.org/", '<a href="https://bad.net/">x</a>'), (14, "http://bad.net/fr/", None), (15, "http://apart.org", "")]
    got = {r.page_id: r.verdict for r in host_trust.judge_urls(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {k: "block" for k in range(15)} | {15: "allow"}
