"""Random forest classifier for arbitrary integer labels, deterministic regardless of row order or partitioning."""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import VectorSlicer
from pyspark.ml.util import MLReader
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixelweir.functions.arrays import iter_chunks
from pixelweir.ml.binning import compute_bin_edges, to_bins
from pixelweir.ml.branches import StoredTrees, grow_branches
from pixelweir.ml.classes import ClassMoments, compute_class_moments, encode_class_index
from pixelweir.ml.splits import Splitter
from pixelweir.ml.stages import Stage, create_stage_param
from pixelweir.options import SEED, require_choice, require_positive
from pixelweir.session import cached

# Maximum tree depth supported by Spark ML.
MAX_DEPTH = 30

# Limit on trees * rows for Spark ML, which keeps every node in one JVM. A tree can have one node per row.
_MOST_NODES_IN_MEMORY = 500_000
_BINNED_ROWS_PER_TASK = 10_000

# Every task sends a histogram per active node, so keep the task count low until tasks reach their row limit.
_SMALL_TASK_COUNT = 8
_MIN_ROWS_PER_TASK = 800
_MAX_ROWS_PER_TASK = 100_000
# Maximum number of duplicate rows shuffled together as one run.
_COPIES_PER_RUN = 256


@dataclass(frozen=True)
class Forest:
    """Random forest that fits each tree on a bootstrap sample of all rows. No hyperparameter depends on the data.

    ``max_depth=None`` uses Spark ML's maximum depth. Each feature is discretized into ``max_bins`` quantile
    bins. Constant features, such as padding, are never sampled as split candidates.

    Unpruned trees grow with the row count. Forests guaranteed to fit in memory are trained by Spark ML; larger ones
    are trained by the same rules and stored as a table of branches. To reduce model size, raise ``min_leaf_rows`` or
    set ``max_train_rows``, which fits on a seeded sample of about that many rows.
    """

    n_trees: int = 100
    max_depth: int | None = MAX_DEPTH
    seed: int = SEED
    max_bins: int = 16
    min_leaf_rows: int = 1
    max_train_rows: int | None = None

    def __post_init__(self):
        require_positive("n_trees", self.n_trees)
        require_positive("min_leaf_rows", self.min_leaf_rows)
        require_choice("max_depth", self.max_depth, [*range(1, MAX_DEPTH + 1), None])
        if self.max_train_rows is not None:
            require_positive("max_train_rows", self.max_train_rows)

    def fit(self, df: DataFrame) -> PipelineModel:
        moments = compute_class_moments(df, at_least=1)
        selector = VaryingFeatures(
            constant=moments.constant_features, length=moments.n_features
        )
        n_train_rows = min(moments.n_rows, self.max_train_rows or moments.n_rows)
        fit_trees = (
            self._in_memory
            if self.n_trees * n_train_rows <= _MOST_NODES_IN_MEMORY
            else self._as_branches
        )
        return PipelineModel(
            [
                selector,
                fit_trees(df, selector, moments, n_train_rows),
                ClassLabels(labels=moments.labels),
            ]
        )

    def _in_memory(
        self, df: DataFrame, selector: Stage, moments: ClassMoments, n_train_rows: int
    ) -> "Trees":
        n_partitions = math.ceil(
            max(
                min(n_train_rows / _MIN_ROWS_PER_TASK, _SMALL_TASK_COUNT),
                n_train_rows / _MAX_ROWS_PER_TASK,
            )
        )
        partitioned_df = selector.transform(
            self._arranged(df, n_train_rows / moments.n_rows, n_partitions)
        )
        with cached(
            partitioned_df.select("varying", encode_class_index(moments.labels))
        ) as train_df:
            return self._classifier().fit(train_df)

    def _as_branches(
        self, df: DataFrame, selector: Stage, moments: ClassMoments, n_train_rows: int
    ) -> StoredTrees:
        if self.max_bins < 2:
            raise ValueError(f"max_bins must be 2 or more, not {self.max_bins}")
        selected_df = selector.transform(df)
        n_classes = len(moments.labels)
        bin_edges = compute_bin_edges(selected_df, "varying", self.max_bins, self.seed)
        depth = self.max_depth or MAX_DEPTH
        splitter = Splitter(
            bin_edges.shape[1],
            n_classes,
            self.max_bins,
            depth,
            self.min_leaf_rows,
            self.seed,
        )

        @F.arrow_udf("binary")
        def bin_features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return (to_bins(chunk, bin_edges) for chunk in iter_chunks(batches))

        binned_df = selected_df.select(
            "label", bin_features(F.unwrap_udt("varying")).alias("features")
        )
        n_partitions = max(
            df.sparkSession.sparkContext.defaultParallelism,
            n_train_rows // _BINNED_ROWS_PER_TASK,
        )
        columns = (
            "key",
            encode_class_index(moments.labels).cast("int").alias("class_no"),
            F.col("features").alias("bins"),
        )
        with cached(
            self._arranged(
                binned_df, n_train_rows / moments.n_rows, n_partitions
            ).select(*columns)
        ) as train_df:
            return StoredTrees(
                grow_branches(train_df, splitter, self.n_trees),
                bin_edges,
                n_classes,
                self.n_trees,
            )

    def _classifier(self) -> RandomForestClassifier:
        return _TreesClassifier(
            featuresCol="varying",
            labelCol="class_no",
            predictionCol="predicted_no",
            rawPredictionCol="",
            probabilityCol="",
            numTrees=self.n_trees,
            maxDepth=self.max_depth or MAX_DEPTH,
            maxBins=self.max_bins,
            minInstancesPerNode=self.min_leaf_rows,
            seed=self.seed,
            cacheNodeIds=True,
        )

    def _arranged(self, df: DataFrame, fraction: float, n_partitions: int) -> DataFrame:
        """Partition, sort and sample rows by label and features only, since the bootstrap uses position or ``key``.

        This keeps ids, paths, timestamps and task retries from affecting the trees. Duplicate rows are counted and
        re-expanded in numbered runs, which avoids partition skew when an image has many copies.
        """
        return (
            df.groupBy("label", "features")
            .count()
            .selectExpr(
                "*",
                f"explode(sequence(0L, count - 1, {_COPIES_PER_RUN}L)) as first_copy",
            )
            .selectExpr("*", "xxhash64(label, features, first_copy) as place")
            .repartition(n_partitions, "place")
            .sortWithinPartitions("place")
            .selectExpr(
                "*",
                f"explode(sequence(1L, least(count - first_copy, {_COPIES_PER_RUN}))) as copy",
            )
            .selectExpr(
                "label", "features", f"xxhash64({self.seed}, place, copy) as key"
            )
            .filter(f"key / pow(2, 64) + 0.5 <= {fraction}d")
        )


class VaryingFeatures(Stage):
    """Adds a ``varying`` column of the features that were not constant in training, or the first if all were."""

    constant = create_stage_param(
        "constant", "the positions that had one value in all training rows"
    )
    length = create_stage_param("length", "the number of features")

    def _transform(self, df: DataFrame) -> DataFrame:
        constant_indices = set(self.getOrDefault(self.constant))
        if not constant_indices:
            return df.withColumn("varying", F.col("features"))
        varying_indices = [
            index
            for index in range(self.getOrDefault(self.length))
            if index not in constant_indices
        ]
        return VectorSlicer(
            inputCol="features", outputCol="varying", indices=varying_indices or [0]
        ).transform(df)


class Trees(RandomForestClassificationModel):
    """Spark ML random forest model that creates the Python wrappers for its trees lazily.

    PySpark creates them eagerly for every new model, at about sixty JVM calls per tree. For a small batch that
    is a large part of the fit time. The package pins PySpark's minor version because of the hooks used here.
    """

    trees = property(RandomForestClassificationModel.trees.func)

    @classmethod
    def read(cls) -> MLReader:
        return RandomForestClassificationModel.read()


class _TreesClassifier(RandomForestClassifier):
    def _create_model(self, java_model) -> Trees:
        return Trees(java_model)


class ClassLabels(Stage):
    """Maps the predicted class index ``predicted_no`` back to its original label."""

    labels = create_stage_param("labels", "the training labels in ascending order")

    def _transform(self, df: DataFrame) -> DataFrame:
        label = F.get(
            F.lit(self.getOrDefault(self.labels)), F.expr("int(predicted_no)")
        )
        return df.withColumn("prediction", label).drop("predicted_no", "varying")
