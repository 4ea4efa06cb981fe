"""Groups, links and counts against a plain comparison of end offsets, on made-up texts."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from sweepkit.llm import token_alignment as alignment

FILES = os.environ["TOKENIZER_DIR"]
A, B = os.path.join(FILES, "byte_bpe_50k.json"), os.path.join(FILES, "piece_bpe_32k.model")
TEXTS = ["The quick brown fox, 1234 times.", "  unhappily  re-encoded\n\n\tnaïve 漢字 🙂", "", None, " ", "a", "has ▁ in it", "x</s><|endoftext|> <0x41>",
         "The quick brown fox, 1234 times.", "é\x00　ß" * 9, "a();\r\n}\r\n \r b"]


def made_texts():
    pick = random.Random(3)
    parts = ["the", " of", "ing", " Straße", "\n", "  ", "7", "42", " antidis", "é", "漢", "?!", " a", "establish", "\t"]
    return TEXTS + ["".join(pick.choice(parts) for _ in range(n)) for n in [5, 30, 200, 200, 40_000]]


def plain_groups(text, library, model):
    """Groups of (A ids, B ids), and the pairs of ids that end together."""
    if not text or "▁" in text:
        return [], []
    ends_a, at = {}, 0
    encoded = library.encode(" " + text, add_special_tokens=False)
    for k, token in zip(encoded.ids, encoded.tokens):
        at += len(token)                            # a character for each byte
        ends_a[at] = k
    ends_b, at = {}, 0
    for k in model.encode(text):
        at += 1 if model.is_byte(k) else len(model.id_to_piece(k).replace("▁", " ").encode())
        ends_b[at] = k
    assert at == len((" " + text).encode()) == max(ends_a)
    groups, first = [], 0
    for end in sorted(ends_a.keys() & ends_b.keys()):
        groups.append(tuple([k for e, k in sorted(ends.items()) if first < e <= end] for ends in (ends_a, ends_b)))
        first = end
    return groups, [(a[-1], b[-1]) for a, b in groups]


def test_alignment_matches_a_plain_comparison(spark):
    library, model = Tokenizer.from_file(A), SentencePieceProcessor(model_file=B)
    library.encode_special_tokens = True
    texts = made_texts()[:-1]
    want = [plain_groups(t, library, model) for t in texts]
    counts = Counter(pair for _, links in want for pair in links)
    most = {}
    for (_, b), n in counts.items():
        most[b] = max(n, most.get(b, 0))
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, n_a string")
    aligned = alignment.align_documents(docs, A, B)
    got = {r.doc_id: r for r in alignment.rate_links(alignment.with_digests(aligned)).collect()}
    for k, (groups, links) in enumerate(want):
        written = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups)
        assert got[k].groups_sha256 == (hashlib.sha256(written.encode()).hexdigest() if groups else "")
        assert (got[k].n_a, got[k].n_b, got[k].n_groups) == (sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups))
        assert got[k].count_sum == sum(counts[p] for p in links)
        assert got[k].n_best == sum(counts[p] == most[p[1]] for p in links)


def test_digests_are_made_where_the_tokens_are(spark):
    docs = spark.createDataFrame(list(enumerate(made_texts()[:-1])), "doc_id long, text string")
    direct = alignment.align_documents(docs, A, B, digests=True)
    assert direct._jdf.queryExecution().executedPlan().toString().count("MapInArrow") == 1
    assert sorted(direct.collect()) == sorted(alignment.with_digests(alignment.align_documents(docs, A, B)).collect())


def test_long_texts_give_back_their_ids(spark):
    text = made_texts()[-1]
    row = alignment.align_documents(spark.createDataFrame([(1, text)], "doc_id long, text string"), A, B).first()
    assert sum(row.a_counts) == len(row.a_ids) and sum(row.b_counts) == len(row.b_ids) and len(row.a_counts) == len(row.b_counts)
    assert row.b_ids == SentencePieceProcessor(model_file=B).encode(text)


def test_runs_are_skipped_to_every_common_end():
    rng = np.random.default_rng(5)
    for size in (1, 2, 3, 17, 400):
        for share in (0.1, 0.6, 0.97):
            a, b = (np.append(np.flatnonzero(rng.random(size) < share) + 1, size + 1) for _ in range(2))
            if share > 0.9:
                b = np.union1d(a, b)
            x, y = alignment.common_ends(a, b)
            assert (a[x] == b[y]).all() and (a[x] == np.intersect1d(a, b)).all()


def test_empty_table(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert alignment.rate_links(alignment.with_digests(alignment.align_documents(none, A, B))).count() == 0
