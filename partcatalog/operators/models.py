"""Learned models with Spark ML: acceptance of shown candidates from user
feedback, and the tool family of a quote line from its text."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IndexToString, NGram, RegexTokenizer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partcatalog.functions.text import normalize_part_number
from partcatalog.functions.times import utc_instant


def _target_rate(train: DataFrame, key: str, prior: float, weight: float = 5.0) -> DataFrame:
    """Smoothed acceptance rate per key, learned from training rows only."""
    return train.groupBy(key).agg(
        ((F.sum(F.col("accepted").cast("double")) + F.lit(prior * weight)) / (F.count(F.lit(1)) + F.lit(weight))).alias(
            f"{key}_rate"
        )
    )


def fit_acceptance(train: DataFrame):
    """Fit the acceptance model on labeled feedback rows (``shown_rank``,
    ``user_code``, ``part_key``, ``accepted``) and return a function that
    scores rows with the same columns (``accepted`` may be absent).

    Features: the shown rank (and its inverse) plus smoothed acceptance rates
    per rank, user and normalized part number, computed from training rows
    only; unseen keys get the overall rate.  A logistic regression turns
    them into a probability.
    """
    prior = train.agg(F.avg(F.col("accepted").cast("double"))).first()[0] or 0.5
    rates = {key: _target_rate(train, key, prior) for key in ("shown_rank", "user_code", "part_key")}

    def featurize(df: DataFrame) -> DataFrame:
        out = df
        for key, rate in rates.items():
            out = out.join(rate, key, "left").fillna(prior, subset=[f"{key}_rate"])
        return out.withColumn("rank_d", F.col("shown_rank").cast("double")).withColumn(
            "inv_rank", F.lit(1.0) / F.greatest(F.col("shown_rank").cast("double"), F.lit(1.0))
        )

    assembler = VectorAssembler(
        inputCols=["rank_d", "inv_rank", "shown_rank_rate", "user_code_rate", "part_key_rate"], outputCol="features"
    )
    model = Pipeline(stages=[assembler, LogisticRegression(maxIter=50, regParam=0.01)]).fit(
        featurize(train).withColumn("label", F.col("accepted").cast("double"))
    )

    def score(df: DataFrame) -> DataFrame:
        return model.transform(featurize(df)).withColumn(
            "acceptance_probability", vector_to_array(F.col("probability")).getItem(1)
        )

    return score


def labeled_feedback(feedback: DataFrame) -> DataFrame:
    return feedback.where(F.col("accepted").isNotNull()).select(
        "feedback_id", "shown_rank", "user_code", normalize_part_number(F.col("part_number")).alias("part_key"),
        "accepted", "feedback_at",
    )


def acceptance_model(feedback: DataFrame, cutoff: str) -> DataFrame:
    """Train on labeled feedback before ``cutoff`` and score labeled feedback
    on or after it (see ``fit_acceptance``)."""
    labeled = labeled_feedback(feedback)
    at = utc_instant(cutoff)
    score = fit_acceptance(labeled.where(F.col("feedback_at") < at))
    return score(labeled.where(F.col("feedback_at") >= at)).select("feedback_id", "acceptance_probability")


def tool_family_model(lines: DataFrame, test_modulus: int = 5) -> DataFrame:
    """Train a text classifier on golden lines whose id is not divisible by
    ``test_modulus`` and predict the tool family of the others.

    A quote line names its tool in a phrase of two or more words ("section
    mill", "short catch overshot"), while part numbers and quantities are
    noise, so the features are hashed counts of adjacent word pairs of the
    letters in the text.  A multinomial logistic regression maps them to a family;
    predictions are families seen in training.
    """
    data = lines.select("golden_id", F.coalesce(F.col("rfq_text"), F.lit("")).alias("text"), "expected_tool_family")
    train = data.where(F.col("golden_id") % test_modulus != 0)
    test = data.where(F.col("golden_id") % test_modulus == 0)
    indexer = StringIndexer(inputCol="expected_tool_family", outputCol="label").fit(train)
    stages = [
        RegexTokenizer(inputCol="text", outputCol="words", pattern=r"[^\p{L}]+", toLowercase=True),
        NGram(n=2, inputCol="words", outputCol="pairs"),
        HashingTF(inputCol="pairs", outputCol="features"),
        LogisticRegression(maxIter=200, regParam=0.001, family="multinomial"),
    ]
    model = Pipeline(stages=stages).fit(indexer.transform(train))
    predicted = model.transform(test)
    labels = IndexToString(inputCol="prediction", outputCol="predicted_family", labels=indexer.labels)
    return labels.transform(predicted).select("golden_id", "predicted_family")
