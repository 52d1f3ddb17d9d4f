"""Marking rows by a list of ids, and the steps that use it to leave most texts where they are."""

from pyspark.sql import functions as F

import corpus_pipeline
from pitchlab.llm.id_marks import with_marks


def test_every_listed_id_is_marked_and_few_others(spark):
    rows = spark.range(-20_000, 20_000).select("id", F.lit("text").alias("text"))
    listed = rows.where("id % 7 = 0").select("id")
    found = with_marks(rows, listed, "id")
    assert found.columns == ["id", "text", "marked"]
    assert found.where("id % 7 = 0 and not marked").count() == 0
    assert found.where("id % 7 != 0 and marked").count() < 4000
    assert found.count() == 40_000


def test_empty_lists_and_missing_ids(spark):
    rows = spark.createDataFrame([(None,), (1,), (1,)], "id long")
    assert with_marks(rows, rows.limit(0), "id").where("not marked").count() == 3
    assert with_marks(rows, rows.where("id = 1"), "id").where("id = 1 and marked").count() == 2


def test_texts_that_stay_are_not_shuffled(spark):
    # Made-up texts in four partitions; the last ten repeat the first ten.
    text = F.concat_ws(" ", *(F.sha2(F.concat_ws(",", F.col("id") % 390, F.lit(k)), 256) for k in range(8)))
    docs = spark.range(0, 400, 1, 4).select(F.col("id").alias("doc_id"), text.alias("text"), F.col("id").alias("row_key"))
    kept = corpus_pipeline.keep_one_of_each_class(spark, docs, "")
    places = {r.doc_id: r.place for r in kept.select("doc_id", F.spark_partition_id().alias("place")).collect()}
    assert sorted(places) == list(range(390))
    assert sum(place == doc_id // 100 for doc_id, place in places.items()) > 300
