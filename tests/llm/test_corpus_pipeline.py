"""The corpus pipeline on made-up documents whose ids are missing or repeated."""

from pyspark.sql import functions as F

import corpus_pipeline


def test_rows_with_missing_and_repeated_ids_are_kept_once(spark, tmp_path):
    # Made-up documents: two without an id, one stored three times, and two texts under one id.
    texts = {name: " ".join(f"{name}{k}" for k in range(40)) for name in ("river", "stone", "cloud", "field", "tower")}
    rows = [(None, "river"), (None, "stone"), (3, "cloud"), (3, "cloud"), (3, "cloud"), (4, "field"), (4, "tower")]
    docs = spark.createDataFrame([(k, texts[t], "en", "s", 0) for k, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path))
    found = packed.where("start = 0").groupBy("doc_id").agg(F.count("*").alias("n")).collect()
    assert {r.doc_id: r.n for r in found} == {None: 2, 3: 1, 4: 2}
