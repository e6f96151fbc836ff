"""Random forest model for demand prediction.

Trees are independent, so the forest is trained as small subforests (``groves``), each a separate Spark ML model.
Spark trains a forest one level at a time and leaves the executors idle between levels. Training subforests
concurrently uses that idle time, and forests of different sizes can reuse the same subforests.
"""

import dataclasses
import random
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import Self

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.forecast.features import KEYS, LABEL
from kerbside.forecast.preparation import FEATURES_COLUMN, fit_preprocessor
from kerbside.functions.draws import DEFAULT_SEED
from kerbside.session import materialize, map_concurrently

TREES_PER_SUBFOREST = 10
PREDICTION = "prediction"

# Bootstrap samples depend on partitioning, so derive the partition count from the row count, not the cluster size.
MIN_TRAINING_PARTITIONS = 2
ROWS_PER_TRAINING_PARTITION = 25_000


@dataclass(frozen=True)
class ForestSettings:
    num_trees: int = 80
    max_depth: int = 25
    min_rows_per_leaf: int = 5
    seed: int = DEFAULT_SEED

    def groves(self) -> list[Self]:
        """Return the settings for each subforest. A larger forest starts with the same subforests as a smaller one."""
        rng = random.Random(self.seed)
        sizes = [
            min(TREES_PER_SUBFOREST, remaining)
            for remaining in range(self.num_trees, 0, -TREES_PER_SUBFOREST)
        ]
        return [
            dataclasses.replace(self, num_trees=size, seed=rng.getrandbits(31))
            for size in sizes
        ]


DEFAULT_FOREST = ForestSettings()


@dataclass(frozen=True)
class DemandModel:
    """A fitted preprocessing pipeline and the trained subforests, each of which adds its own prediction column."""

    preparation: PipelineModel
    groves: Sequence[RandomForestRegressionModel]
    least_demand: float
    greatest_demand: float

    @property
    def prediction(self) -> str:
        """SQL expression for the mean prediction across all trees.

        The result is clamped to the training label range because a tree with an empty bootstrap sample predicts 0.
        """
        tree_counts = {
            grove.getPredictionCol(): grove.getOrDefault("numTrees")
            for grove in self.groves
        }
        weighted_sum = " + ".join(
            f"{count} * {prediction_col}"
            for prediction_col, count in tree_counts.items()
        )
        return f"least(greatest(({weighted_sum}) / {sum(tree_counts.values())}, {self.least_demand}D), {self.greatest_demand}D)"

    def pipeline(self) -> PipelineModel:
        """Assemble the full model from built-in stages so that any Spark ML application can load and apply it."""
        averaging_stage = SQLTransformer(
            statement=f"SELECT *, {self.prediction} AS {PREDICTION} FROM __THIS__"
        )
        return PipelineModel([*self.preparation.stages, *self.groves, averaging_stage])


def train_forest(
    split_df: DataFrame, settings: ForestSettings = DEFAULT_FOREST
) -> PipelineModel | None:
    """Fit the preprocessor and forest on the 'train' split only. Return None if that split is empty."""
    model = train_forests(split_df, [settings]).get(settings)
    return model and model.pipeline()


def train_forests(
    split_df: DataFrame, param_grid: Sequence[ForestSettings]
) -> dict[ForestSettings, DemandModel]:
    """Train one model per entry in ``param_grid``, fitting shared subforests only once.

    Return an empty dict if the 'train' split is empty.
    """
    train_df = split_df.filter("split = 'train'")
    row_count, *demand_range = train_df.agg(
        F.count("*"), F.min(LABEL), F.max(LABEL)
    ).first()
    if row_count == 0:
        return {}
    # Tree models reject NaN. A fallback of 0 is safe because a constant feature is never split on.
    preprocessor = fit_preprocessor(train_df, fallback=0.0)
    num_partitions = max(
        MIN_TRAINING_PARTITIONS, row_count // ROWS_PER_TRAINING_PARTITION
    )
    sorted_df = train_df.repartition(num_partitions, *KEYS).sortWithinPartitions(*KEYS)
    # Clear the ML attribute metadata to avoid Spark's minimum row count. One-hot features split the same without it.
    vectors = materialize(
        preprocessor.transform(sorted_df)
        .select(FEATURES_COLUMN, LABEL)
        .withMetadata(FEATURES_COLUMN, {})
    )
    fit_fn = partial(_fit_subforest, vectors=vectors)

    # Start the deepest subforests first because they take longest to train.
    subforest_settings = sorted(
        {grove for settings in param_grid for grove in settings.groves()},
        key=lambda grove: -grove.max_depth,
    )
    subforest_models = dict(
        zip(
            subforest_settings,
            map_concurrently(vectors.sparkSession, fit_fn, subforest_settings),
            strict=True,
        )
    )
    return {
        settings: DemandModel(
            preprocessor, [*map(subforest_models.get, settings.groves())], *demand_range
        )
        for settings in param_grid
    }


def _fit_subforest(
    grove: ForestSettings, vectors: DataFrame
) -> RandomForestRegressionModel:
    return RandomForestRegressor(
        featuresCol=FEATURES_COLUMN,
        labelCol=LABEL,
        predictionCol="_".join(map(str, ("vote", *dataclasses.astuple(grove)))),
        numTrees=grove.num_trees,
        maxDepth=grove.max_depth,
        minInstancesPerNode=grove.min_rows_per_leaf,
        # Set explicitly: this is Spark's default for regression forests, but not for a single-tree subforest.
        featureSubsetStrategy="onethird",
        seed=grove.seed,
        # Cache each row's node IDs to avoid sending the partial trees to the executors at every level.
        cacheNodeIds=True,
    ).fit(vectors)
