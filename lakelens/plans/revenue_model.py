"""Estimating the box-office revenue of recent movies, which is often unknown."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakelens.session import shared_root
from lakelens.sources.tables import read_table

MEASURES = ("budget", "popularity", "vote_count", "runtime")
PREDICTED_LOG = (0.0, 25.0)  # revenues from 1 to about 72 billion


def revenue_features(movies: DataFrame) -> DataFrame:
    """One row per movie id with what the model may look at. Repeated rows count once: of
    differing ones, each measure takes its greatest value. A measure that is unknown (NULL, not
    above 0 or not finite) is marked as such, so that it isn't taken for a small one."""
    known = {c: F.max(F.when((F.col(c) > 0) & (F.col(c) < 1e18), F.col(c))).alias(c) for c in MEASURES}
    rows = movies.groupBy("id").agg(*known.values(), F.max("vote_average").alias("vote_average"),
                                    F.max("revenue").alias("revenue"), F.max("release_date").alias("release_date"),
                                    F.min(F.lower("original_language")).alias("language"))
    logs = {f"{c}_log": F.coalesce(F.log1p(F.col(c).cast("double")), F.lit(0.0)) for c in MEASURES}
    missing = {f"{c}_unknown": F.col(c).isNull().cast("double") for c in MEASURES}
    return rows.withColumns({**logs, **missing, "language": F.coalesce(F.nullif("language", F.lit("")), F.lit("unknown")),
                             "vote": F.coalesce(F.nanvl("vote_average", F.lit(None)), F.lit(0.0)),
                             "month": F.month("release_date").cast("string")})


def movie_revenue_model(movies: DataFrame, first_day: dt.date = dt.date(2015, 1, 1)) -> DataFrame:
    """Predict the revenue of every movie released from ``first_day`` on, having learned from
    earlier movies whose revenue is known (above 0).

    Movies are split by release date before their rows are put together, so no revenue from
    ``first_day`` on reaches the training rows. The model is linear in the logarithms of the
    measures; Spark ML fits it in one pass that adds up a small matrix. Raises ``ValueError``
    if there are movies to predict but none to learn from."""
    spark = movies.sparkSession
    shared_root(spark)
    train = revenue_features(movies.where((F.col("release_date") < F.lit(first_day)) & (F.col("revenue") > 0)))
    train = train.withColumn("label", F.log("revenue")).checkpoint()
    recent = revenue_features(movies.where(F.col("release_date") >= F.lit(first_day)).withColumn("revenue", F.lit(None)))
    if train.isEmpty():
        if not recent.isEmpty():
            raise ValueError(f"no movie before {first_day} has a known revenue to learn from")
        return recent.select("id", F.lit(0.0).alias("predicted_revenue"))
    numbers = [f"{c}_{kind}" for c in MEASURES for kind in ("log", "unknown")] + ["vote"]
    model = Pipeline(stages=[
        StringIndexer(inputCols=["language", "month"], outputCols=["language_ix", "month_ix"], handleInvalid="keep"),
        OneHotEncoder(inputCols=["language_ix", "month_ix"], outputCols=["language_vec", "month_vec"]),
        VectorAssembler(inputCols=[*numbers, "language_vec", "month_vec"], outputCol="features"),
        LinearRegression(solver="normal", regParam=0.01)]).fit(train)
    bounded = F.greatest(F.lit(PREDICTED_LOG[0]), F.least(F.lit(PREDICTED_LOG[1]), F.col("prediction")))
    return model.transform(recent).select("id", F.exp(bounded).alias("predicted_revenue"))


def movie_revenue_model_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return movie_revenue_model(read_table(spark, tables_dir, "movies"))
