"""The three rating predictors as ``pyspark.ml`` Estimator/Model pairs.

``KnnBasic``, ``KnnMeans`` and ``BiasedFactors`` fit on a DataFrame of
(user_id, isbn, rating) and return a Model whose ``transform`` adds
``estimate``, ``actual_k`` and ``was_impossible`` to any frame with
user_id and isbn, one output row per input row, with the fallbacks and
clipping of the underlying operators.  They fit into ``pyspark.ml``
pipelines and parameter maps like the built-in estimators.
"""

from __future__ import annotations

from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.operators import factors, knn


class _NeighbourhoodParams(Params):
    similarity = Param(Params._dummy(), "similarity", "cosine, msd, pearson or pearson_baseline", TypeConverters.toString)
    userBased = Param(Params._dummy(), "userBased", "compare readers instead of books", TypeConverters.toBoolean)
    k = Param(Params._dummy(), "k", "largest number of neighbours per prediction", TypeConverters.toInt)
    minK = Param(Params._dummy(), "minK", "fewest neighbours for a basic estimate", TypeConverters.toInt)

    def _init_params(self, similarity: str, user_based: bool, k: int, min_k: int) -> None:
        self._setDefault(similarity="cosine", userBased=False, k=knn.K, minK=knn.MIN_K)
        self._set(similarity=similarity, userBased=user_based, k=k, minK=min_k)


class NeighbourhoodModel(Model, _NeighbourhoodParams):
    """A fitted kNN model; ``kind`` is 'basic' or 'means'."""

    def __init__(self, fit: knn.NeighbourhoodFit, kind: str, k: int, min_k: int):
        super().__init__()
        self._init_params(fit.measure, fit.user_based, k, min_k)
        self.fit_tables = fit
        self.kind = kind

    def _transform(self, dataset: DataFrame) -> DataFrame:
        scored = knn.score(self.fit_tables, dataset, self.getOrDefault(self.k), self.getOrDefault(self.minK))
        other = "means" if self.kind == "basic" else "basic"
        return (
            scored.withColumnRenamed(f"{self.kind}_estimate", "estimate")
            .withColumnRenamed(f"{self.kind}_impossible", "was_impossible")
            .drop(f"{other}_estimate", f"{other}_impossible", "vid")
        )


class _NeighbourhoodEstimator(Estimator, _NeighbourhoodParams):
    kind = ""

    def __init__(self, similarity: str = "cosine", user_based: bool = False, k: int = knn.K, min_k: int = knn.MIN_K):
        super().__init__()
        self._init_params(similarity, user_based, k, min_k)

    def _fit(self, dataset: DataFrame) -> NeighbourhoodModel:
        fit = knn.fit(dataset, self.getOrDefault(self.similarity), self.getOrDefault(self.userBased))
        return NeighbourhoodModel(fit, self.kind, self.getOrDefault(self.k), self.getOrDefault(self.minK))


class KnnBasic(_NeighbourhoodEstimator):
    """Similarity-weighted mean of the neighbours' ratings."""

    kind = "basic"


class KnnMeans(_NeighbourhoodEstimator):
    """Mean-centred kNN: the entity's mean plus weighted neighbour deviations."""

    kind = "means"


class _FactorParams(Params):
    rank = Param(Params._dummy(), "rank", "number of latent factors", TypeConverters.toInt)
    maxIter = Param(Params._dummy(), "maxIter", "ALS iterations", TypeConverters.toInt)
    regParam = Param(Params._dummy(), "regParam", "ALS L2 penalty", TypeConverters.toFloat)
    seed = Param(Params._dummy(), "seed", "random seed", TypeConverters.toInt)


class FactorsModel(Model, _FactorParams):
    def __init__(self, model: factors.FactorModel):
        super().__init__()
        self.model = model

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return (
            factors.predict(self.model, dataset)
            .withColumn("actual_k", F.lit(0).cast("long"))
            .withColumn("was_impossible", F.lit(False))
        )


class BiasedFactors(Estimator, _FactorParams):
    """mu + b_u + b_i + p_u . q_i, fitted as biases then ALS on the residuals."""

    def __init__(
        self,
        rank: int = factors.RANK,
        max_iter: int = factors.ALS_ITERATIONS,
        reg_param: float = factors.ALS_REG,
        seed: int = factors.SEED,
    ):
        super().__init__()
        self._set(rank=rank, maxIter=max_iter, regParam=reg_param, seed=seed)

    def _fit(self, dataset: DataFrame) -> FactorsModel:
        model = factors.fit(
            dataset,
            rank=self.getOrDefault(self.rank),
            iterations=self.getOrDefault(self.maxIter),
            reg=self.getOrDefault(self.regParam),
            seed=self.getOrDefault(self.seed),
        )
        return FactorsModel(model)
