"""A regression of imdb_rating on cast, director and location treated as categories.

Each feature value is encoded as its own category (hashed into a fixed-width
vector by default, or indexed and one-hot encoded) and fed to a ridge linear
regression. Training rows come weighted: identical rows are collapsed into
one row whose count is the weight, so the fit never needs the fanned-out join.
"""

from __future__ import annotations

import math
from contextlib import contextmanager

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import FeatureHasher, HashingTF, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.ml.regression import LinearRegression
from pyspark.ml.stat import Summarizer
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURES = ["cast", "director", "location"]
LABEL = "imdb_rating"
WEIGHT = "weight"
# Slots for hashed categories: raise it with the number of actors, directors and places.
HASHED_FEATURES = 1 << 18


def _encoding_stages(features, encoding: str, hashed_features: int) -> list:
    if encoding == "hashed":
        # Each "column=value" pair lands in one of hashed_features slots: no vocabulary is kept,
        # NULL adds nothing and an unseen value shares a slot with whatever hashes there.
        return [FeatureHasher(inputCols=list(features), categoricalCols=list(features),
                              outputCol="features", numFeatures=hashed_features)]
    if encoding != "indexed":
        raise ValueError(f"unknown encoding {encoding!r}")
    idx = [f"{c}_idx" for c in features]
    vec = [f"{c}_vec" for c in features]
    indexer = StringIndexer(inputCols=list(features), outputCols=idx, handleInvalid="keep",
                            stringOrderType="frequencyDesc")
    encoder = OneHotEncoder(inputCols=idx, outputCols=vec, handleInvalid="keep", dropLast=True)
    return [indexer, encoder, VectorAssembler(inputCols=vec, outputCol="features")]


def rating_pipeline(features=FEATURES, label: str = LABEL, weight: str | None = WEIGHT,
                    reg_param: float = 0.001, max_iter: int = 20, encoding: str = "hashed",
                    hashed_features: int = HASHED_FEATURES) -> Pipeline:
    """Encode the categories and regress.

    ``hashed`` (the default) maps each ``column=value`` pair to one of a fixed
    number of slots: no vocabulary is collected, the model has a fixed size
    however many actors, directors and places there are, and NULL adds
    nothing. ``indexed`` gives every seen value its own coefficient and NULL
    or unseen values an all-zero code, but collects each vocabulary on the
    driver when fitting. Both gave the same held-out error on the test data.
    """
    lr = LinearRegression(featuresCol="features", labelCol=label, predictionCol="prediction",
                          regParam=reg_param, elasticNetParam=0.0, standardization=False,
                          maxIter=max_iter, tol=1e-6)
    if weight:
        lr.setWeightCol(weight)
    return Pipeline(stages=[*_encoding_stages(features, encoding, hashed_features), lr])


@contextmanager
def training_rows(df: DataFrame, rows_per_partition: int = 100_000, most_rows: int = 2_000_000):
    """Within the block, ``df`` cached and read in about one partition per ``rows_per_partition`` rows.

    The fit makes one pass per iteration, so many small partitions would cost
    more than the work in them, and every task reports to the driver. With four
    partitions per core they grow instead, up to ``most_rows``. The rows are
    computed in full parallel first; only the cached result is read in fewer tasks.
    """
    held = df.is_cached
    rows = df.persist()
    try:
        n = rows.count()
        enough = max(4 * df.sparkSession.sparkContext.defaultParallelism, math.ceil(n / most_rows))
        yield rows.coalesce(max(1, min(math.ceil(n / rows_per_partition), enough)))
    finally:
        if not held:
            rows.unpersist()


def fit(weighted: DataFrame, reg_param: float = 0.001, encoding: str = "hashed",
        hashed_features: int = HASHED_FEATURES) -> PipelineModel:
    """Fit on weighted training rows (features, label and weight columns)."""
    with training_rows(weighted) as data:
        return rating_pipeline(reg_param=reg_param, encoding=encoding, hashed_features=hashed_features).fit(data)


def predict(model: PipelineModel, rows: DataFrame, keep: list[str]) -> DataFrame:
    """Score rows, binding the features by column name; returns ``keep`` plus ``prediction``."""
    scored = model.transform(rows.select(*keep, *[c for c in FEATURES if c not in keep]))
    return scored.select(*keep, "prediction")


def weighted_rmse(scored: DataFrame, label: str = LABEL, weight: str = WEIGHT,
                  prediction: str = "prediction") -> DataFrame:
    """One-row frame with the weighted root mean squared error of ``prediction``."""
    err = (F.col(prediction) - F.col(label)) ** 2
    return scored.agg(F.sqrt(F.sum(err * F.col(weight)) / F.sum(weight)).alias("rmse"))


def used_slots(encoded: DataFrame) -> DataFrame:
    """Vectors ``features`` without the slots that are zero in all rows.

    A ridge regression gives such slots no weight, but each of its steps sends
    the driver a number per slot.
    """
    counts = encoded.select(Summarizer.numNonZeros(F.col("features")).alias("n")).first().n
    used = np.flatnonzero(counts.toArray()) if counts else np.zeros(0, int)
    size = max(1, len(used))

    @F.udf(VectorUDT())
    def renumbered(features):
        return Vectors.sparse(size, np.searchsorted(used, features.indices), features.values)

    return encoded.withColumn("features", renumbered("features"))


def cross_validate(weighted: DataFrame, fold_col: str, reg_params=(0.0003, 0.001, 0.003, 0.01),
                   parallelism: int = 2):
    """Grid search over the ridge strength with user-defined folds (rows of one title share a fold).

    Returns the fitted ``CrossValidatorModel``; its ``avgMetrics`` line up with the grid.
    Rows are encoded once for all fits; the best model encodes its rows itself.
    """
    encoder, lr = rating_pipeline().getStages()
    lr.setSolver("l-bfgs")
    grid = ParamGridBuilder().addGrid(lr.regParam, list(reg_params)).build()
    evaluator = RegressionEvaluator(labelCol=LABEL, predictionCol="prediction", metricName="rmse",
                                    weightCol=WEIGHT)
    cv = CrossValidator(estimator=lr, estimatorParamMaps=grid, evaluator=evaluator,
                        foldCol=fold_col, parallelism=parallelism)
    with training_rows(weighted) as data:
        with training_rows(used_slots(encoder.transform(data)).select(fold_col, "features", LABEL, WEIGHT)) as encoded:
            found = cv.fit(encoded)
        found.bestModel = rating_pipeline(reg_param=found.bestModel.getRegParam()).fit(data)
        return found, grid


# Who and what a document names; each value is a category of its own.
NAMED = ("directors", "cast", "genres", "languages", "countries")


def with_names(docs: DataFrame) -> DataFrame:
    """Add column ``names``: every non-null value of the ``NAMED`` arrays, marked with its array."""
    def marked(column: str):
        known = F.filter(F.coalesce(F.col(column), F.array().cast("array<string>")), lambda value: value.isNotNull())
        return F.transform(known, lambda value: F.concat(F.lit(f"{column}="), value))

    return docs.withColumn("names", F.concat(*map(marked, NAMED)))


def fit_documents(rated: DataFrame, reg_param: float = 0.001, hashed_features: int = HASHED_FEATURES) -> PipelineModel:
    """Fit ``imdb_rating`` on the ``names`` of rated documents; unseen and missing names add nothing."""
    names = HashingTF(inputCol="names", outputCol="features", numFeatures=hashed_features, binary=True)
    regression = LinearRegression(featuresCol="features", labelCol=LABEL, regParam=reg_param, elasticNetParam=0.0,
                                  standardization=False, maxIter=30)
    with training_rows(rated.select("names", LABEL)) as data:
        return Pipeline(stages=[names, regression]).fit(data)
