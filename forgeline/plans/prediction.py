"""Merge prediction for open pull requests.

A logistic regression learns, from PRs closed before a cutoff, which ones got
merged, and scores every open PR with a merge probability.  Features use only
what is known when a PR is opened: the title's words and its leading word (the
conventional-commit type such as ``fix`` or ``perf``), and also repository,
author and creation time if they help to rank the newer PRs closed before the
cutoff (or as ``categorical`` says).  Categorical values and title words are
hashed into a fixed-size vector (feature hashing), so no vocabulary is
collected on the driver and the model size does not grow with the number of
authors or repositories.  Training runs as Spark ML's distributed
optimisation.

The held-out check scores PRs closed on or after the cutoff the same way and
reports the area under the ROC curve and the mean predicted probability
beside the actual merge rate.
"""

from __future__ import annotations

import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher, HashingTF, RegexTokenizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgeline.functions.time import collect_instant, utc_day_of_week, utc_hour, utc_instant
from forgeline.plans.model_jobs import models_from
from forgeline.session import ensure_checkpoint_dir, run_folder

log = logging.getLogger(__name__)

HASHED_FEATURES = 1 << 14
TITLE_FEATURES = 1 << 12
# Categorical inputs: the small set, and every allowed one.
DEFAULT_CATEGORICAL = ("f_title_head",)
ALL_CATEGORICAL = ("f_repo", "f_author", "f_title_head", "f_hour", "f_weekday")


def prediction_features(fct_prs: DataFrame) -> DataFrame:
    """Model inputs derived only from fields known when a PR opens; NULLs become neutral values."""
    return fct_prs.select(
        "pr_id",
        "state",
        "is_merged",
        "created_at",
        F.coalesce("repo_name", F.lit("")).alias("f_repo"),
        F.coalesce("author_username", F.lit("")).alias("f_author"),
        F.coalesce("title", F.lit("")).alias("f_title"),
        F.coalesce(F.split(F.coalesce("title", F.lit("")), r"[:( ]", 2)[0], F.lit("")).alias("f_title_head"),
        F.coalesce(utc_hour(F.col("created_at")).cast("string"), F.lit("")).alias("f_hour"),
        F.coalesce(utc_day_of_week(F.col("created_at")).cast("string"), F.lit("")).alias("f_weekday"),
        F.log1p(F.coalesce(F.col("pr_number").cast("double"), F.lit(0.0))).alias("f_number"),
    )


def merge_pipeline(categorical=DEFAULT_CATEGORICAL) -> Pipeline:
    tokens = RegexTokenizer(inputCol="f_title", outputCol="title_tokens", pattern=r"\W+", toLowercase=True)
    title = HashingTF(inputCol="title_tokens", outputCol="title_vec", numFeatures=TITLE_FEATURES)
    hashed = FeatureHasher(inputCols=list(categorical), outputCol="cat_vec", numFeatures=HASHED_FEATURES)
    assemble = VectorAssembler(inputCols=["title_vec", "cat_vec"], outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol="label", regParam=0.02, maxIter=100)
    return Pipeline(stages=[tokens, title, hashed, assemble, model])


def training_rows(features: DataFrame, cutoff) -> DataFrame:
    """Closed PRs created before ``cutoff``, labelled by whether they were merged."""
    return features.where(
        (F.col("state") == "closed") & (F.col("created_at") < utc_instant(cutoff))
    ).withColumn("label", F.col("is_merged").cast("double"))


def held_out_rows(features: DataFrame, cutoff) -> DataFrame:
    """Closed PRs created at or after ``cutoff``."""
    return features.where(
        (F.col("state") == "closed") & (F.col("created_at") >= utc_instant(cutoff))
    ).withColumn("label", F.col("is_merged").cast("double"))


def merge_probability(model: PipelineModel, rows: DataFrame) -> DataFrame:
    scored = model.transform(rows)
    return scored.withColumn("merge_probability", vector_to_array("probability")[1])


def held_out_quality(model: PipelineModel, held_out: DataFrame) -> DataFrame:
    """One row: held-out PRs, area under ROC, mean predicted probability and merge rate."""
    scored = merge_probability(model, held_out).cache()
    n = scored.count()
    auc = None
    if n > 0 and scored.select("label").distinct().count() == 2:
        auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(scored)
    stats = scored.agg(
        F.count(F.lit(1)).alias("held_out_prs"),
        F.avg("merge_probability").alias("mean_probability"),
        F.avg("label").alias("merge_rate"),
    )
    result = stats.withColumn("auc", F.lit(auc).cast("double"))
    scored.unpersist()
    return result


def default_cutoff(fct_prs: DataFrame):
    """The time by which 70 percent of closed PRs had been created."""
    closed = fct_prs.where(F.col("state") == "closed")
    return collect_instant(closed, F.timestamp_micros(F.percentile_approx(F.unix_micros("created_at"), 0.7)))


def choose_categorical(features: DataFrame, cutoff) -> tuple[str, ...]:
    """The categorical inputs that rank best within the PRs closed before ``cutoff``.

    Each choice learns from the older 70 percent of them and is judged on the newer ones, so PRs
    held out after the cutoff play no part.  The small set is kept where there is nothing to judge by.
    """
    closed = features.where((F.col("state") == "closed") & (F.col("created_at") < utc_instant(cutoff)))
    if closed.isEmpty():
        return DEFAULT_CATEGORICAL
    middle = default_cutoff(closed)
    older, newer = training_rows(closed, middle), held_out_rows(closed, middle)
    if older.isEmpty():
        return DEFAULT_CATEGORICAL
    quality = {
        inputs: held_out_quality(merge_pipeline(inputs).fit(older), newer).first()["auc"] or 0.0
        for inputs in (DEFAULT_CATEGORICAL, ALL_CATEGORICAL)
    }
    log.info("area under ROC before the cutoff by inputs: %s", quality)
    return max(quality, key=quality.get)


def pr_merge_prediction(fct_prs: DataFrame, cutoff, categorical=None) -> tuple[DataFrame, PipelineModel]:
    """Scores for every open PR, and the fitted model; the inputs are chosen on PRs before ``cutoff`` unless given."""
    features = prediction_features(fct_prs)
    categorical = categorical or choose_categorical(features, cutoff)
    model = merge_pipeline(categorical).fit(training_rows(features, cutoff))
    scores = merge_probability(model, features.where(F.col("state") == "open")).select("pr_id", "merge_probability")
    return scores, model


def pr_merge_prediction_job(spark: SparkSession, tables_dir: str, cutoff=None, quality_table: str | None = None) -> DataFrame:
    """Train before ``cutoff``, write the held-out quality measures, return open-PR scores."""
    fct_prs = models_from(spark, tables_dir).fct_pull_requests
    ensure_checkpoint_dir(spark)
    fct_prs = fct_prs.checkpoint()
    cutoff = cutoff if cutoff is not None else default_cutoff(fct_prs)
    scores, model = pr_merge_prediction(fct_prs, cutoff)
    quality = held_out_quality(model, held_out_rows(prediction_features(fct_prs), cutoff))
    quality_table = quality_table or run_folder(spark, "pr_merge_prediction") + "/held_out_quality"
    quality.withColumn("cutoff", utc_instant(cutoff)).write.mode("overwrite").parquet(quality_table)
    row = spark.read.parquet(quality_table).first()
    log.info("merge prediction held-out quality: %s", row.asDict() if row else None)
    return scores
