"""Stages of the corpus pipeline on rows that are easy to lose. All texts are made up."""

import random

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = [a + b for a in "ka lo mi ru ten vas por sil".split() for b in "na re ti do".split()]


def sentence(seed, n=60):
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) for _ in range(n))


def stored(spark, folder, rows):
    path = str(folder / "documents.parquet")
    spark.createDataFrame([(k, t, "en", "web", None if t is None else len(t)) for k, t in rows], COLUMNS).write.parquet(path)
    return spark.read.parquet(path)


def test_without_labels_no_document_is_toxic(spark, tmp_path):
    docs = stored(spark, tmp_path, [(1, "mild and sunny"), (2, None), (None, "")])
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    assert corpus_pipeline.drop_toxic(spark, docs, str(tmp_path)).count() == 3


def test_one_row_of_each_group_stays(spark, tmp_path):
    a, b, c, d = map(sentence, range(4))
    rows = [(1, a), (1, a), (1, a),             # a repeated row
            (2, b), (3, b), (3, c),             # doc_id 3 has a copy and a text of its own
            (None, d), (None, d), (None, a),    # copies without a doc_id
            (4, None), (4, None), (5, "")]      # texts without words are nobody's copies
    docs = stored(spark, tmp_path, rows)
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, str(tmp_path)).collect()
    assert sorted(((r.doc_id, r.text) for r in kept), key=repr) == sorted(
        [(1, a), (2, b), (3, c), (None, d), (4, None), (4, None), (5, "")], key=repr)
