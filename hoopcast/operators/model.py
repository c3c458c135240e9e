"""The stacked forecaster: logistic regression on top of Gaussian naive Bayes.

Training rows are those of a training matrix with all six features set,
labelled ``home_win``.  One MLlib :class:`~pyspark.ml.Pipeline` does the
work:

1. ``VectorAssembler`` puts the six features, unscaled, into a vector;
2. ``NaiveBayes(modelType='gaussian')`` fits class priors (class shares),
   per-class means and population variances, each variance widened by
   1e-9 times the largest feature variance; its predicted class, with a
   tie going to 0, becomes the seventh feature ``nb_class``;
3. a second ``VectorAssembler`` adds ``nb_class``;
4. ``LogisticRegression`` minimises ``0.5 * |w|^2 + sum of log-losses``
   with an unpenalised intercept on unscaled features.  MLlib averages the
   loss over the training weight ``n``, so the same optimum needs
   ``regParam = 1 / n`` and ``standardization = False``.

Fitting is distributed (MLlib aggregates on the executors; the driver
only steps the optimiser), and scoring is a lazy ``transform``, so any
number of target games can be scored.  An empty or one-class training set
yields no model, and then every forecast is null.  Targets with a missing
feature get a null forecast.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hoopcast.operators.features import FEATURES, complete

STACKED = FEATURES + ["nb_class"]
"""The seven model inputs, in order."""

LABEL = "home_win"
PENALTY_C = 1.0
"""Inverse strength of the L2 penalty against the summed log-loss."""

MAX_ITER = 500
TOL = 1e-12


def logistic(n: float) -> LogisticRegression:
    """A regression of ``_label`` on ``features`` that penalises ``n`` games' summed log-loss as step 4 does."""
    return LogisticRegression(featuresCol="features", labelCol="_label", family="binomial",
                              regParam=1.0 / (PENALTY_C * n), elasticNetParam=0.0,
                              standardization=False, fitIntercept=True,
                              maxIter=MAX_ITER, tol=TOL)


def _pipeline(n: float, weight_col: str | None) -> Pipeline:
    nb = NaiveBayes(modelType="gaussian", featuresCol="nb_features", labelCol="_label",
                    predictionCol="nb_class", rawPredictionCol="nb_raw",
                    probabilityCol="nb_probability")
    lr = logistic(n)
    if weight_col:
        nb.setWeightCol(weight_col)
        lr.setWeightCol(weight_col)
    return Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="nb_features"),
        nb,
        VectorAssembler(inputCols=STACKED, outputCol="features"),
        lr,
    ])


@dataclass
class Forecaster:
    """A fitted stack, or the rule for a training set it cannot be fit on.

    ``model`` is None when the training set is empty or has one class;
    ``only_label`` is that class in the one-class case.
    """

    model: PipelineModel | None
    n: float
    labels: list[int]
    only_label: int | None = None
    moments: dict[str, tuple[float, float]] = field(default_factory=dict)
    """Mean and variance of each feature in the one-class case."""

    @property
    def fitted(self) -> bool:
        return self.model is not None

    # -- scoring -------------------------------------------------------
    def _vectors(self, rows: DataFrame) -> DataFrame:
        filled = rows.withColumn("_complete", complete(*FEATURES))
        for c in FEATURES:
            filled = filled.withColumn(f"_f_{c}", F.coalesce(F.col(c), F.lit(0.0)))
        assembler = VectorAssembler(inputCols=[f"_f_{c}" for c in FEATURES],
                                    outputCol="nb_features")
        return assembler.transform(filled)

    def with_nb_class(self, rows: DataFrame) -> DataFrame:
        """``rows`` plus ``nb_class`` (null where a feature is missing)."""
        if self.model is None:
            value = F.lit(self.only_label).cast("int") if self.only_label is not None \
                else F.lit(None).cast("int")
            return rows.withColumn("nb_class", F.when(complete(*FEATURES), value))
        nb = self.model.stages[1]
        scored = nb.transform(self._vectors(rows))
        return scored.select(
            *rows.columns,
            F.when(F.col("_complete"), F.col("nb_class").cast("int")).alias("nb_class"))

    def predict(self, rows: DataFrame) -> DataFrame:
        """``rows`` plus ``win_pred``, the probability that the home team wins."""
        if self.model is None:
            return rows.withColumn("win_pred", F.lit(None).cast("double"))
        nb, lr = self.model.stages[1], self.model.stages[3]
        staged = nb.transform(self._vectors(rows))
        staged = VectorAssembler(
            inputCols=[f"_f_{c}" for c in FEATURES] + ["nb_class"],
            outputCol="features").transform(staged)
        scored = lr.transform(staged)
        p = vector_to_array(F.col("probability")).getItem(1)
        return scored.select(*rows.columns,
                             F.when(F.col("_complete"), p).alias("win_pred"))

    # -- parameters ----------------------------------------------------
    def nb_parameters(self, spark: SparkSession) -> DataFrame:
        """One row per (label, feature): prior, mean, variance."""
        schema = T.StructType([
            T.StructField("label", T.IntegerType()),
            T.StructField("feature", T.StringType()),
            T.StructField("prior", T.DoubleType()),
            T.StructField("mean", T.DoubleType()),
            T.StructField("variance", T.DoubleType()),
        ])
        if self.model is None:
            spread = 1e-9 * max((v for _, v in self.moments.values()), default=0.0)
            return spark.createDataFrame(
                [(self.only_label, name, 1.0, mean, variance + spread)
                 for name, (mean, variance) in self.moments.items()], schema)
        nb = self.model.stages[1]
        priors = nb.pi.toArray()
        theta = nb.theta.toArray()
        sigma = nb.sigma.toArray()
        rows = [(label, name, float(math.exp(priors[label])),
                 float(theta[label][j]), float(sigma[label][j]))
                for label in self.labels for j, name in enumerate(FEATURES)]
        return spark.createDataFrame(rows, schema)

    def coefficients(self, spark: SparkSession) -> DataFrame:
        """One row per term: 'intercept', then the seven inputs in order."""
        schema = T.StructType([T.StructField("term", T.StringType()),
                               T.StructField("coefficient", T.DoubleType())])
        if self.model is None:
            return spark.createDataFrame([], schema)
        lr = self.model.stages[3]
        rows = [("intercept", float(lr.intercept))]
        rows += [(name, float(w)) for name, w in zip(STACKED, lr.coefficients.toArray())]
        return spark.createDataFrame(rows, schema)


def _moments(rows: DataFrame, weight_col: str | None) -> dict[str, tuple[float, float]]:
    """Each feature's mean and population variance, in one pass each."""
    weight = F.col(weight_col) if weight_col else F.lit(1.0)
    means = rows.agg(*[(F.sum(F.col(c) * weight) / F.sum(weight)).alias(c) for c in FEATURES]).first()
    spread = rows.agg(*[(F.sum((F.col(c) - means[c]) ** 2 * weight) / F.sum(weight)).alias(c)
                        for c in FEATURES]).first()
    return {c: (means[c], spread[c]) for c in FEATURES}


def fit(train: DataFrame, weight_col: str | None = None) -> Forecaster:
    """Fit the stack on training rows (six features and ``home_win``).

    Rows with a missing feature are not trained on.  With ``weight_col``
    each row stands for that many identical games; ``n`` is then the total
    weight, so a grouped set fits exactly as the rows it replaces.
    """
    cols = FEATURES + [LABEL] + ([weight_col] if weight_col else [])
    rows = (train.where(complete(*FEATURES)).select(*cols)
            .withColumn("_label", F.col(LABEL).cast("double")))
    for c in FEATURES:
        rows = rows.withColumn(c, F.col(c).cast("double"))
    rows = rows.cache()
    try:
        weight = F.sum(weight_col) if weight_col else F.count(F.lit(1))
        summary = rows.groupBy(LABEL).agg(weight.alias("w")).collect()
        labels = sorted(int(r[LABEL]) for r in summary if r["w"] and r["w"] > 0)
        n = float(sum(r["w"] for r in summary if r["w"]))
        if len(labels) < 2:
            only = labels[0] if labels else None
            return Forecaster(None, n, labels, only, _moments(rows, weight_col) if labels else {})
        model = _pipeline(n, weight_col).fit(rows)
        return Forecaster(model, n, labels)
    finally:
        rows.unpersist()
