"""One global boosted-tree regressor for all counties.

The model reads the 21 calendar and history features plus one indicator per training county.
It is MLlib's ``GBTRegressor``: trees are grown from histograms that every task aggregates
over its own rows, so training scales with the cluster rather than one machine.

Learning rate: MLlib fits each tree to the negative gradient of squared error, ``2 * residual``,
so ``stepSize = 0.05`` moves predictions as far per tree as a rate of 0.1 on plain residuals.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescast.models.encoding import DESIGN_FEATURES, assembler, county_encoder_stages
from salescast.storage import reliable_checkpoint


@dataclass(frozen=True)
class BoostedSettings:
    """Tree ensemble settings; defaults give 200 trees of depth 6 at rate 0.1, seed 42."""

    trees: int = 200
    depth: int = 6
    learning_rate: float = 0.1
    seed: int = 42
    bins: int = 32

    def regressor(self, label_col: str) -> GBTRegressor:
        return GBTRegressor(
            featuresCol="features",
            labelCol=label_col,
            predictionCol="prediction",
            lossType="squared",
            maxIter=self.trees,
            maxDepth=self.depth,
            stepSize=self.learning_rate / 2,
            seed=self.seed,
            maxBins=self.bins,
            # Following a row down a few levels costs less than storing where it is after each.
            cacheNodeIds=False,
            checkpointInterval=10,
        )


def boosted_pipeline(label_col: str = "target_y",
                     settings: BoostedSettings = BoostedSettings(),
                     feature_cols: list[str] = DESIGN_FEATURES) -> Pipeline:
    """County indicators, feature vector and the tree ensemble as one pipeline."""
    return Pipeline(
        stages=[*county_encoder_stages(), assembler(feature_cols), settings.regressor(label_col)]
    )


# Training rows per task of the boosting rounds. Every round runs several small jobs over the
# training rows, so tasks much smaller than this spend their time on scheduling, not work.
ROWS_PER_TRAINING_TASK = 50_000


def fit_packed(pipeline: Pipeline, train: DataFrame) -> PipelineModel:
    """Fit a pipeline that ends with a tree ensemble.

    The training rows are checkpointed (their lineage is the whole feature pipeline) and
    packed into about one task per ``ROWS_PER_TRAINING_TASK`` rows, without a shuffle; they are
    persisted because every boosting round scans them. The shared checkpoint folder also lets
    Spark ML cut the lineage of its per-round node assignments.
    """
    train = reliable_checkpoint(train)
    tasks = max(1, math.ceil(train.count() / ROWS_PER_TRAINING_TASK))
    train = train.coalesce(tasks).persist()
    try:
        return pipeline.fit(train)
    finally:
        train.unpersist()


def fit_boosted(split_rows: DataFrame, label_col: str = "target_y",
                settings: BoostedSettings = BoostedSettings(),
                feature_cols: list[str] = DESIGN_FEATURES) -> PipelineModel:
    """Fit on the ``train`` rows only."""
    return fit_packed(boosted_pipeline(label_col, settings, feature_cols),
                      split_rows.where(F.col("split") == "train"))


def predict(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Rows with the model's ``prediction``; helper columns of the pipeline are dropped."""
    return model.transform(rows).drop("county_idx", "county_vec", "features")
