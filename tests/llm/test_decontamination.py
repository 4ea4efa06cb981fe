"""Benchmark windows in texts against a plain search, on made-up rows."""

import random
import re

from sweepkit.llm import decontamination

WORDS = "ka lo Mi ru ten é 漢字 9 x7 o".split()
SEPARATORS = [" ", "  ", ", ", "\n", "-", "'"]


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(text, items):
    own, hit, found = words(text), set(), set()
    for item, passage in items:
        window = words(passage)
        for k in range(max(1, len(window) - 9) if window else 0):
            part = window[k:k + 10]
            for at in range(len(own) - len(part) + 1):
                if own[at:at + len(part)] == part:
                    hit |= set(range(at, at + len(part)))
                    found.add(str(item))
    return len(own), len(hit), sorted(found - {"None"})


def made_rows():
    pick = random.Random(4)

    def text(n):
        return "".join(pick.choice(WORDS) + pick.choice(SEPARATORS) for _ in range(n))

    items = [(k, text(pick.choice([3, 9, 10, 14, 25]))) for k in range(30)]
    items += [(3, items[4][1]), (5, items[5][1]), (100, None), (101, ""), (102, " .. "), (None, text(12)), (7, "ten ten ten")]
    docs = [(k, text(40) + pick.choice(items[:30])[1].upper() + ". " + text(10) if k % 3 else text(30)) for k in range(80)]
    docs += [(200, None), (201, ""), (202, "?!"), (203, "ten ten ten ten"), (203, "ten ten ten ten"), (None, "TEN-ten ten")]
    docs += [(204, text(60_000) + items[10][1])]
    return docs, items


def test_hits_match_a_plain_search(spark):
    docs, items = made_rows()
    rows = spark.createDataFrame(docs, "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    want = sorted(repr((d, *expected(t, items))) for d, t in docs)
    for max_bytes in (decontamination.MAX_SET_BYTES, 5000):        # one set, and several in turn
        found = decontamination.find_contamination(rows, benchmark, max_bytes).collect()
        assert sorted(repr((r.doc_id, r.n_words, r.n_hit, r["items"])) for r in found) == want


def test_passages_or_documents_go(spark):
    passage = " ".join(f"w{k}" for k in range(12))
    rows = spark.createDataFrame([(1, f"é before, {passage}! after", 5, "a"), (2, "clean text", 6, "b"), (3, None, 7, None), (4, passage, 8, "c")],
                                 "doc_id long, text string, runs int, `row name` string")
    benchmark = spark.createDataFrame([(1, passage.upper())], "item_id long, text string")
    cut = decontamination.remove_contamination(rows, benchmark)
    assert cut.columns == rows.columns
    assert sorted(map(tuple, cut.collect())) == [(1, "é before, ! after", 5, "a"), (2, "clean text", 6, "b"), (3, None, 7, None), (4, "", 8, "c")]
    assert sorted(r.doc_id for r in decontamination.remove_contamination(rows, benchmark, whole=True).collect()) == [2, 3]


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    some = spark.createDataFrame([(1, "one two")], "doc_id long, text string")
    assert decontamination.find_contamination(none, some.withColumnRenamed("doc_id", "item_id")).count() == 0
    row = decontamination.find_contamination(some, none.withColumnRenamed("doc_id", "item_id")).first()
    assert (row.n_words, row.n_hit, row["items"], row.runs) == (2, 0, [], [])
