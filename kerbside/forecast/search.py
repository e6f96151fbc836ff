"""Grid search over the random forest's tree count and maximum depth.

Smaller forests reuse the first subforests of larger ones, so training and scoring at each depth cost only as
much as the largest forest of that depth.
"""

import dataclasses
from collections.abc import Mapping, Sequence
from itertools import chain
from operator import itemgetter
from typing import Any

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.forecast.features import LABEL
from kerbside.forecast.forest import (
    DEFAULT_FOREST,
    DemandModel,
    ForestSettings,
    train_forests,
)
from kerbside.forecast.scoring import SPLITS, repartition_across_cores
from kerbside.session import map_concurrently
from kerbside.sources.files import from_records

TREE_COUNTS = (10, 20, 30, 40, 50, 60, 70, 80)
DEPTHS = (5, 10, 15, 20, 25)
GRID_SCHEMA = "num_trees int, max_depth int, train_rmse double, test_rmse double, best_on_test boolean, best_on_train boolean"


def run_grid_search(
    split_df: DataFrame,
    tree_counts: Sequence[int] = TREE_COUNTS,
    depths: Sequence[int] = DEPTHS,
    settings: ForestSettings = DEFAULT_FOREST,
) -> DataFrame:
    """Return the train and test RMSE for each tree count and depth, or no rows if a split is empty.

    The best configuration for each split is flagged. Ties are broken by fewest trees, then by lowest depth.
    """
    spark = split_df.sparkSession
    if split_df.select("split").distinct().count() < len(SPLITS):
        return from_records(spark, [], GRID_SCHEMA)
    grid = [
        dataclasses.replace(settings, num_trees=size, max_depth=depth)
        for depth in depths
        for size in tree_counts
    ]
    models = train_forests(split_df, grid)
    models_by_depth = [
        {params: models[params] for params in grid if params.max_depth == depth}
        for depth in depths
    ]
    results = list(
        chain.from_iterable(
            map_concurrently(
                spark, lambda group: _evaluate_models(group, split_df), models_by_depth
            )
        )
    )
    for split in SPLITS:
        best = min(results, key=itemgetter(f"{split}_rmse", "num_trees", "max_depth"))
        for result in results:
            result[f"best_on_{split}"] = result is best
    return from_records(spark, results, GRID_SCHEMA)


def _evaluate_models(
    models: Mapping[ForestSettings, DemandModel], split_df: DataFrame
) -> list[dict[str, Any]]:
    """Return each model's hyperparameters and RMSE per split, computed in a single pass over the data."""
    rmse_exprs = [
        F.sqrt(F.avg(F.pow(F.expr(model.prediction) - F.col(LABEL), 2)))
        for model in models.values()
    ]
    results = [
        {"num_trees": params.num_trees, "max_depth": params.max_depth}
        for params in models
    ]
    for split, *rmse_values in (
        _with_subforest_predictions(split_df, list(models.values()))
        .groupBy("split")
        .agg(*rmse_exprs)
        .collect()
    ):
        for result, rmse in zip(results, rmse_values, strict=True):
            result[f"{split}_rmse"] = rmse
    return results


def _with_subforest_predictions(
    df: DataFrame, models: Sequence[DemandModel]
) -> DataFrame:
    """Add the subforest predictions of models that were trained together, scoring shared subforests only once."""
    subforests = {
        subforest.uid: subforest for model in models for subforest in model.groves
    }
    return PipelineModel(
        [*models[0].preparation.stages, *subforests.values()]
    ).transform(repartition_across_cores(df))
