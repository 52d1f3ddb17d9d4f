"""Judge documents by two views, their words and their page's data, that teach each other."""

from __future__ import annotations

import uuid

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF, RegexTokenizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from pitchlab.llm.tables import read_table
from pitchlab.session import scratch_path

#: About how many labels the classifiers learn from at most.
SAMPLE = 20_000
WORD_FEATURES = 1 << 14
CONFIDENT = 0.97
#: Most weight of all unlabelled documents together, as a share of that of the labelled ones.
PSEUDO_WEIGHT = 0.5
ROUNDS = 2
#: Layout of the page: length, line length, and shares of capitals, signs, digits and different words.
LAYOUT = ("length", "line", "capitals", "signs", "digits", "variety")


@F.arrow_udf(ArrayType(IntegerType()))
def _marks(texts: pa.Array) -> pa.Array:
    """How many capitals, signs, digits and line ends each text has."""
    counts = [pc.count_substring_regex(texts, p).cast(pa.int32()) for p in (r"\p{Lu}", r"[^\p{L}\p{N}\s]", r"\p{N}", r"\n")]
    values = pa.concat_arrays(counts).to_numpy().reshape(len(counts), -1).T.ravel()
    return pa.ListArray.from_arrays(pa.array(range(0, len(values) + 1, len(counts)), pa.int32()), pa.array(values))


def with_views(
    docs: DataFrame, text_column: str = "text", page_columns: tuple[str, ...] = ("source", "lang"), kept: list[str] | None = None
) -> DataFrame:
    """The feature vectors ``word_view`` and ``page_view``, and each document's ``kept`` columns, or all, as ``row``."""
    page_data = F.array(*(F.concat(F.lit(f"{c}="), F.coalesce(F.col(c).cast("string"), F.lit(""))) for c in page_columns))
    text = F.coalesce(F.col(text_column), F.lit(""))
    docs = docs.select(F.struct(*(kept or ["*"])).alias("row"), page_data.alias("page_data"), text.alias("plain_text"))
    docs = docs.withColumn("marks", _marks("plain_text"))
    words = RegexTokenizer(inputCol="plain_text", outputCol="found_words", pattern=r"\p{L}+|[^\p{L}\s]+", gaps=False)
    hashed = HashingTF(inputCol="different_words", outputCol="word_view", numFeatures=WORD_FEATURES, binary=True)
    page = HashingTF(inputCol="page_data", outputCol="page_hashes", numFeatures=256, binary=True)
    view = VectorAssembler(inputCols=[*LAYOUT, "page_hashes"], outputCol="page_view", handleInvalid="keep")
    found = hashed.transform(words.transform(docs).withColumn("different_words", F.array_distinct("found_words")))
    length, count = F.length("plain_text"), F.greatest(F.size("found_words"), F.lit(1))
    found = found.withColumns(
        {
            "length": F.log1p(length),
            "line": F.log1p(length / (1 + F.col("marks")[3])),
            **{name: F.col("marks")[k] / F.greatest(length, F.lit(1)) for k, name in enumerate(("capitals", "signs", "digits"))},
            "variety": F.size("different_words") / F.sqrt(count),
        }
    )
    return view.transform(page.transform(found)).drop("plain_text", "found_words", "different_words", "marks", "page_data", "page_hashes", *LAYOUT)


def _fitted(rows: DataFrame, view: str, label: Column, weight: Column) -> LogisticRegressionModel:
    # Of the many words only a few tell; an absolute penalty drops the others.
    penalty = {"regParam": 0.005, "elasticNetParam": 1.0, "maxIter": 20} if view == "word_view" else {"regParam": 0.002, "maxIter": 12}
    learner = LogisticRegression(featuresCol=view, labelCol="target", weightCol="weight", predictionCol="", rawPredictionCol="", **penalty)
    return learner.fit(rows.select(view, label.cast("double").alias("target"), weight.alias("weight")).where("target is not null"))


def _chance(model: LogisticRegressionModel, rows: DataFrame, name: str) -> DataFrame:
    scored = model.setProbabilityCol("chances").transform(rows)
    return scored.withColumn(name, vector_to_array("chances")[1]).drop("chances")


def _odds(chance: str) -> Column:
    kept = F.least(F.greatest(F.col(chance), F.lit(1e-6)), F.lit(1 - 1e-6))
    return F.log(kept / (1 - kept))


def judge_documents(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    page_columns: tuple[str, ...] = ("source", "lang"),
    sample: int = SAMPLE,
    kept: list[str] | None = None,
) -> DataFrame:
    """Add the chances that a document is good: ``word_score``, ``page_score`` and, of both, ``quality``.

    ``labels`` has the id and ``good`` (1 or 0) of some documents. All labels are used, or about
    half of ``sample`` of a kind that has more, weighted by the kind's number; documents whose
    labels are not drawn count as unlabelled. One classifier sees only the words, one only the page's
    data and layout; in each round, every unlabelled document of which one view is confident is
    a further example for the other. A held-out fifth of the labels calibrates both scores into
    one. Every document is scored on its whole text; nulls count as empty. Without labels of
    both kinds, all scores are the share of good labels, or 1 if there are none. ``kept`` names the
    columns of ``docs`` to return, all by default; without the text, far less is stored on the way.
    """
    known = labels.where("good is not null").groupBy(id_column).agg(F.min("good").cast("int").alias("good"))
    known = known.join(docs.select(id_column), id_column, "left_semi")
    counts = {r["good"]: r["count"] for r in known.groupBy("good").count().collect()}
    if len(counts) < 2:
        only = F.lit(float(next(iter(counts), 1)))
        return docs.select(kept or "*").withColumns({"word_score": only, "page_score": only, "quality": only})
    shares = {kind: min(1.0, sample / 2 / count) for kind, count in counts.items()}
    mean = sum(counts.values()) / sum(shares[kind] * count for kind, count in counts.items())
    share = F.when(F.col("good") == 1, shares[1]).otherwise(shares[0])
    drawn = F.pmod(F.xxhash64(id_column), F.lit(1_000_000)) < share * 1_000_000
    few = F.broadcast(known.where(drawn).withColumn("label_weight", 1 / share / mean))  # about sample rows at most

    stored_columns = kept and list(dict.fromkeys([id_column, *kept]))
    views = with_views(docs, text_column, page_columns, stored_columns).withColumn(id_column, F.col("row")[id_column])
    held_out = F.pmod(F.xxhash64(id_column, F.lit(1)), F.lit(5)) == 0
    # Stored with the documents: finding the views in the texts costs far more than reading them back.
    stored = scratch_path(docs.sparkSession, f"views-{uuid.uuid4().hex[:12]}")
    views.join(few, id_column, "left").withColumn("held_out", held_out).drop(id_column).write.parquet(stored)
    rows = docs.sparkSession.read.parquet(stored)
    labelled, unlabelled = rows.select(F.count("good"), F.count_if(F.isnull("good"))).first()
    pseudo_weight = PSEUDO_WEIGHT * min(1.0, labelled / max(unlabelled, 1))
    if rows.where("good is not null and not held_out").select("good").distinct().count() < 2:
        rows = rows.withColumn("held_out", F.lit(False))  # too few labels to hold any out

    own = F.when(~F.col("held_out"), F.col("good"))
    word_model = _fitted(rows, "word_view", own, F.col("label_weight"))
    page_model = _fitted(rows, "page_view", own, F.col("label_weight"))
    for _ in range(ROUNDS):
        guessed = _chance(page_model, _chance(word_model, rows, "by_words"), "by_page")

        def taught(by: str) -> Column:
            """The document's label, or what the other view is sure of."""
            sure = F.when(F.col(by) >= CONFIDENT, 1).when(F.col(by) <= 1 - CONFIDENT, 0)
            return F.when(F.col("good").isNotNull(), own).otherwise(sure)

        weight = F.when(F.col("good").isNotNull(), F.col("label_weight")).otherwise(pseudo_weight)
        word_model, page_model = (
            _fitted(guessed, "word_view", taught("by_page"), weight),
            _fitted(guessed, "page_view", taught("by_words"), weight),
        )

    def scored(frame: DataFrame) -> DataFrame:
        both = _chance(page_model, _chance(word_model, frame, "word_score"), "page_score")
        return both.withColumns({"word_odds": _odds("word_score"), "page_odds": _odds("page_score")})

    odds = VectorAssembler(inputCols=["word_odds", "page_odds"], outputCol="odds")
    held = rows.where("good is not null").where("held_out")
    if held.select("good").distinct().count() < 2:
        held = rows.where("good is not null")
    joint = _fitted(odds.transform(scored(held)), "odds", F.col("good"), F.col("label_weight"))
    joint_weights, base = joint.coefficients.tolist(), float(joint.intercept)
    sum_of_odds = F.col("word_odds") * joint_weights[0] + F.col("page_odds") * joint_weights[1] + base
    judged = scored(rows).withColumn("quality", 1 / (1 + F.exp(-sum_of_odds)))
    added = "word_score", "page_score", "quality"
    return judged.select(*(F.col("row")[c].alias(c) for c in kept or docs.columns if c not in added), *added)


def good_labels(labels: DataFrame) -> DataFrame:
    """Labelled documents that are good: of high quality and not toxic."""
    good = (F.coalesce("quality", F.lit(1)) == 1) & (F.coalesce("toxic", F.lit(0)) == 0)
    return labels.where("quality is not null or toxic is not null").select("doc_id", good.cast("int").alias("good"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scores of every document, and whether it is kept."""
    docs, labels = read_table(spark, data_dir, "documents"), good_labels(read_table(spark, data_dir, "labels"))
    judged = judge_documents(docs, labels, kept=["doc_id"])
    return judged.select("doc_id", "word_score", "page_score", "quality", (F.col("quality") >= 0.5).alias("keep"))
