"""Model fitting on Spark ML: categorical encodings and held-out scoring.

Training and scoring are distributed Spark ML jobs; no data is collected.
Categorical features are indexed (unseen values kept as their own index) and
one-hot encoded; high-cardinality ids can instead be replaced by a smoothed
label rate learned on the training rows only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def categorical_stages(columns: Sequence[str]) -> tuple[list, list[str]]:
    """Index and one-hot encode string columns; returns stages and vector columns."""
    # One indexer over all columns learns every vocabulary in a single pass.
    indexer = StringIndexer(inputCols=list(columns),
                            outputCols=[f"{c}__idx" for c in columns],
                            handleInvalid="keep", stringOrderType="frequencyDesc")
    encoder = OneHotEncoder(inputCols=[f"{c}__idx" for c in columns],
                            outputCols=[f"{c}__vec" for c in columns],
                            handleInvalid="keep")
    return [indexer, encoder], [f"{c}__vec" for c in columns]


def feature_pipeline(categorical: Sequence[str], numeric: Sequence[str],
                     estimator) -> Pipeline:
    stages, vectors = categorical_stages(categorical) if categorical else ([], [])
    assembler = VectorAssembler(inputCols=[*vectors, *numeric], outputCol="features",
                                handleInvalid="keep")
    return Pipeline(stages=[*stages, assembler, estimator])


def smoothed_rate(train: DataFrame, key: str, label: Column, prior_weight: float = 20.0,
                  name: str | None = None) -> tuple[DataFrame, float]:
    """Per key value, the label rate shrunk towards the global rate.

    ``(positives + prior_weight * global_rate) / (rows + prior_weight)``:
    rare keys stay close to the global rate instead of memorising noise.
    Learned from ``train`` only; returns (``key`` with the rate column, the
    global rate).
    """
    name = name or f"{key}__rate"
    stats = train.groupBy(key).agg(F.sum(label.cast("double")).alias("_pos"),
                                   F.count(F.lit(1)).alias("_n"))
    overall = train.agg(F.avg(label.cast("double"))).first()[0] or 0.0
    return stats.select(key, ((F.col("_pos") + F.lit(prior_weight * overall))
                              / (F.col("_n") + F.lit(prior_weight))).alias(name)), overall


def with_rate(df: DataFrame, rates: DataFrame, key: str, overall: float,
              name: str) -> DataFrame:
    """Attach a learned rate by key; unseen keys get the global rate."""
    return (df.join(rates, key, "left")
            .withColumn(name, F.coalesce(F.col(name), F.lit(overall))))


def positive_probability(prediction: DataFrame, column: str = "probability") -> Column:
    """The probability of class index 1 from a classifier's output vector."""
    from pyspark.ml.functions import vector_to_array
    return vector_to_array(F.col(column))[1]


def nothing_to_score(train: DataFrame, test: DataFrame) -> bool:
    """True when there are no rows to score; raises when there are rows to
    score but none to learn from (no prediction would be meaningful)."""
    if test.isEmpty():
        return True
    if train.isEmpty():
        raise ValueError("no training rows: cannot fit a model to score the held-out rows")
    return False
