"""Prepare a folder's documents for training: filter, deduplicate, protect and pack them.

Every stage takes (spark, docs, data_dir) and returns a DataFrame; all but the last return the
columns of ``docs``. The first adds ``row_key``, a number of its own for every row, by which the
later ones tell rows apart: ``doc_id`` may be null or repeated. ``run`` writes each stage's result to the shared storage folder and reads
it back for the next one, so a lost executor costs no more than the stage at hand.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlab.llm.id_marks import with_marks
from pitchlab.llm.near_duplicates import near_duplicate_classes
from pitchlab.llm.packing import pack_documents
from pitchlab.llm.private_data import replace_private_data
from pitchlab.llm.quality import good_labels, judge_documents
from pitchlab.llm.repeated_passages import remove_repeated_passages
from pitchlab.llm.tables import read_table, tokenizer_file
from pitchlab.session import scratch_path

#: Least chance of being good with which a document stays.
LEAST_QUALITY = 0.5


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier does not reject, with ``row_key``, which is fixed once they are written."""
    judged = judge_documents(docs, good_labels(read_table(spark, data_dir, "labels")))
    return judged.where(F.col("quality") >= LEAST_QUALITY).select(docs.columns).withColumn("row_key", F.monotonically_increasing_id())


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One row of every near-duplicate class: the one with the smallest id, and of equal or missing ids the first."""
    classes = near_duplicate_classes(docs, "row_key").join(docs.select("row_key", "doc_id"), "row_key")
    first = classes.groupBy("class_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")).alias("first"))
    others = classes.select("row_key").join(first.select("first.row_key"), "row_key", "left_anti").checkpoint()
    # Only the texts that may have to go are shuffled.
    marked = with_marks(docs, others, "row_key")
    kept = marked.where("marked").join(others, "row_key", "left_anti")
    return marked.where("not marked").unionByName(kept).select(docs.columns)


def _with_text(docs: DataFrame, columns: list[str]) -> DataFrame:
    """The columns with the length that fits a changed text."""
    return docs.withColumn("n_chars", F.char_length("text").cast("long")).select(columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the passages that an earlier one has; what a cut leaves of a character goes too."""
    kept = F.translate(F.make_valid_utf8(F.col("kept").cast("string")), "�", "")
    text = F.when(F.size("removed") > 0, kept).otherwise(F.col("text"))
    return _with_text(remove_repeated_passages(docs, "row_key").withColumn("text", text), docs.columns)


def hide_private_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with invented values in place of personal data."""
    return _with_text(replace_private_data(docs, secret="pitchlab", id_column="row_key"), docs.columns)


def pack_windows(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The pieces of all documents, with their ids, in windows of 1024."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("quality classifier", keep_good_documents),
    ("near-duplicate removal", keep_one_of_each_class),
    ("repeated-passage removal", cut_repeated_passages),
    ("private-data replacement", hide_private_data),
    ("packing", pack_windows),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents and return the packed pieces."""
    folder = scratch_path(spark, f"corpus-{uuid.uuid4().hex}")
    docs = read_table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
