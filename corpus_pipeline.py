"""From raw documents to packed training sequences.

Each stage takes (spark, docs, folder), where `docs` is read from Parquet files with the columns
of the `documents` table and `folder` holds the other tables, and works on everything that the
stage before it kept:

1. toxicity          documents that the classifier calls toxic go; none where no labels teach it
2. line dedup        passages that an earlier document has are cut out; a document that held
                     nothing else goes
3. near duplicates   one row of each group stays, the one with the lowest doc_id
4. personal data     each span is replaced by its kind, such as <email>
5. packing           the texts become token sequences of a fixed length

Rows with a null doc_id or text pass stages 1 to 4 unless their score or text rejects them.
The result has one row per piece of a document, with its token ids and its place in a sequence.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sweepkit.llm import line_dedup, ngram_join, packing, personal_data, toxicity
from sweepkit.llm.common import read_table
from sweepkit.sources.snapshots import shared_root

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def _with_length(docs: DataFrame) -> DataFrame:
    """The documents' columns, with n_chars as the text now is; null texts keep theirs."""
    return docs.withColumn("n_chars", F.coalesce(F.length("text").cast("long"), "n_chars")).select(*COLUMNS)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    model = toxicity.train(toxicity.examples(docs, read_table(spark, folder, "labels")))
    return toxicity.score(docs, model).where(F.col("score") < toxicity.THRESHOLD).select(*COLUMNS)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    cut = line_dedup.drop_repeated_passages(docs)
    return _with_length(cut.where((F.col("n_dropped") == 0) | F.col("text").rlike(r"[^ \t\n\x0B\f\r]")))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    # Where a row lies in its file tells it from all others, however often it is read.
    row = F.concat_ws(":", F.xxhash64("_metadata.file_path"), "_metadata.row_index")
    copies = ngram_join.surplus_rows(docs, row)
    return docs.withColumn("row", row).join(copies, "row", "left_anti").select(*COLUMNS)


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return _with_length(personal_data.mask_personal_data(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("line dedup", cut_repeated_passages),
    ("near duplicates", keep_one_of_each_group),
    ("personal data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the `documents` table in `folder`. Each result is written under the
    session's shared checkpoint folder and read again by the next stage."""
    docs = read_table(spark, folder, "documents")
    root = f"{shared_root(spark)}/corpus-{os.urandom(8).hex()}"
    for number, (name, stage) in enumerate(STAGES, 1):
        path = f"{root}/{number}-{name.replace(' ', '-')}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
