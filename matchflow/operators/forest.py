"""A random forest over two categorical features with very many categories.

MLlib's forest keeps the categories of every split as a set of numbers, and every task counts
all categories of all nodes.  With tens of thousands of club names this outgrows both driver and
executors.  Here rows are dealt out by category, so that a task counts its own
categories only, nodes are split in parallel, and a split takes one bit a category.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle, keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReader, DefaultParamsWriter, MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchflow.functions import trees

# The tree functions travel with the tasks, so executors need no installed copy of this package.
cloudpickle.register_pickle_by_value(trees)

ROWS_A_TASK = 50_000
# Label counts by node and category that a task holds to split its nodes.
COUNTS_A_TASK = 2 ** 22
BINS_A_ROW = 4096


class _ForestParams(Params):
    featuresCol = Param(Params._dummy(), "featuresCol", "vector of the two category numbers", TypeConverters.toString)
    labelCol = Param(Params._dummy(), "labelCol", "class number from 0", TypeConverters.toString)
    numTrees = Param(Params._dummy(), "numTrees", "number of trees", TypeConverters.toInt)
    maxDepth = Param(Params._dummy(), "maxDepth", "depth of every tree, from 1 to 5", TypeConverters.toInt)
    maxBins = Param(Params._dummy(), "maxBins", "number of categories of either feature", TypeConverters.toInt)
    numClasses = Param(Params._dummy(), "numClasses", "number of classes", TypeConverters.toInt)
    seed = Param(Params._dummy(), "seed", "seed of the bootstrap samples", TypeConverters.toInt)
    weightCol = Param(Params._dummy(), "weightCol", "how many equal rows a row stands for, if not one", TypeConverters.toString)

    def __init__(self):
        super().__init__()
        self._setDefault(featuresCol="features", labelCol="label", numTrees=100, maxDepth=5, maxBins=50,
                         numClasses=3, seed=42)


def alike(rows: DataFrame, seed: int, number: Column | None = None) -> DataFrame:
    """Equal rows of ``a``, ``b`` and ``label`` as one with their number ``alike`` and a hash
    ``pick``.  More than ``trees.MOST_ALIKE`` become several, so that a frequent pairing can be
    spread over tasks.  A row stands for ``number`` equal ones, if given."""
    most, pairing = trees.MOST_ALIKE, ("a", "b", "label")
    return (rows.groupBy(*pairing).agg(F.sum(F.lit(1) if number is None else number).alias("n"))
            .select(*pairing, "n", F.explode(F.sequence(F.lit(0), F.col("n") - 1, F.lit(most))).alias("start"))
            .select(*pairing, F.least(F.col("n") - F.col("start"), F.lit(most)).cast("int").alias("alike"),
                    F.xxhash64(*pairing, "start", F.lit(seed)).alias("pick")))


class CategoryForest(Estimator, _ForestParams):
    """Random forest with Gini impurity, bootstrap samples as large as the input, and both
    features tried at every node.  Equal rows are counted and drawn together, since clubs meet season
    after season.  The fitted trees depend neither on the order of the rows nor on the number of tasks."""

    @keyword_only
    def __init__(self, *, featuresCol: str = "features", labelCol: str = "label", numTrees: int = 100,
                 maxDepth: int = 5, maxBins: int = 50, numClasses: int = 3, seed: int = 42,
                 weightCol: str | None = None):
        super().__init__()
        self._set(**self._input_kwargs)
        if not 1 <= maxDepth <= 5:
            raise ValueError(f"trees can be 1 to 5 levels deep, not {maxDepth}")

    def _fit(self, dataset: DataFrame) -> CategoryForestModel:
        depth, bins, classes = (self.getOrDefault(p) for p in ("maxDepth", "maxBins", "numClasses"))
        count, context = self.getOrDefault("numTrees"), dataset.sparkSession.sparkContext
        category = vector_to_array(self.getOrDefault("featuresCol"))
        number = F.col(self.getOrDefault("weightCol")) if self.isSet("weightCol") else F.lit(1)
        rows = dataset.select(
            number.cast("long").alias("number"),
            category[0].cast("int").alias("a"), category[1].cast("int").alias("b"),
            F.col(self.getOrDefault("labelCol")).cast("int").alias("label"))
        distinct = alike(rows, self.getOrDefault("seed"), F.col("number")).persist()
        tasks = max(context.defaultParallelism, 2 * distinct.count() // ROWS_A_TASK)
        # Each row once for either feature.  A frequent category is spread over several tasks.
        sides = (distinct.select("label", "pick", "alike", F.inline(F.array(
            F.struct(F.lit(0).alias("side"), F.col("a").alias("own"), F.col("b").alias("other")),
            F.struct(F.lit(1).alias("side"), F.col("b").alias("own"), F.col("a").alias("other")))))
            .repartitionByRange(tasks, "side", "own", "other", "pick").persist())
        known = np.zeros((2, count, bins), np.uint32)
        leaves = np.zeros((count, 2 ** depth, classes))
        try:
            for level in range(depth):
                shared = context.broadcast(known)

                def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
                    held = [batch for batch in batches if batch.num_rows]
                    if held:
                        yield from trees.node_counts(pa.Table.from_batches(held), shared.value, level, classes)

                def split(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
                    yield trees.split_nodes(batches, bins, classes)

                splitting = max(context.defaultParallelism, 2 ** level * count * 2 * bins * classes // COUNTS_A_TASK)
                found = (sides.mapInArrow(counted, trees.COUNTS).repartition(splitting, "tree", "node")
                         .mapInArrow(split, trees.SPLITS).collect())
                shared.unpersist()
                for row in found:
                    go_right = np.unpackbits(np.frombuffer(row.go_right, np.uint8), count=bins).astype(np.uint32)
                    known[row.side, row.tree] |= go_right << np.uint32(row.node)
                    if level == depth - 1:
                        leaf = 2 * row.node - 2 ** depth
                        leaves[row.tree, leaf:leaf + 2] = [np.array(n) / sum(n) for n in (row.low, row.high)]
        finally:
            sides.unpersist()
            distinct.unpersist()
        return self._copyValues(CategoryForestModel(known, leaves))


class CategoryForestModel(Model, _ForestParams, MLWritable, MLReadable):
    """The fitted trees; see :mod:`matchflow.functions.trees` for how they are kept."""

    def __init__(self, known: np.ndarray, leaves: np.ndarray):
        super().__init__()
        self.known, self.leaves = known, leaves
        self._shared = None

    def _transform(self, dataset: DataFrame) -> DataFrame:
        """Add ``probability``, the share of each class, and ``prediction``, the likeliest class."""
        if self._shared is None:
            self._shared = dataset.sparkSession.sparkContext.broadcast((self.known, self.leaves))
        shared = self._shared

        def shares(first: pa.Array, second: pa.Array) -> pa.Array:
            found = trees.class_shares(*shared.value, first.to_numpy(zero_copy_only=False), second.to_numpy(zero_copy_only=False))
            ends = np.arange(len(found) + 1, dtype=np.int32) * found.shape[1]
            return pa.ListArray.from_arrays(pa.array(ends), pa.array(found.ravel()))

        category = vector_to_array(self.getOrDefault("featuresCol"))
        probability = F.arrow_udf(shares, "array<double>")(category[0].cast("int"), category[1].cast("int"))
        return dataset.withColumn("probability", probability).withColumn(
            "prediction", (F.array_position("probability", F.array_max("probability")) - 1).cast("double"))

    @property
    def toDebugString(self) -> str:
        """Every tree: the categories that each node sends right, and the class shares of the leaves."""
        lines = [f"{self.uid}: {len(self.leaves)} trees"]
        for tree, leaves in enumerate(self.leaves):
            lines.append(f"tree {tree}")
            for node in range(1, len(leaves)):
                for side in (0, 1):
                    right = np.flatnonzero(self.known[side, tree] >> np.uint32(node) & 1)
                    if len(right):
                        lines.append(f"  node {node}: feature {side} in {right.tolist()} goes right")
            lines += [f"  leaf {leaf}: {shares.tolist()}" for leaf, shares in enumerate(leaves)]
        return "\n".join(lines)

    def write(self) -> MLWriter:
        return _ForestWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _ForestReader()


class _ForestWriter(MLWriter):
    def __init__(self, model: CategoryForestModel):
        super().__init__()
        self.model = model

    def saveImpl(self, path: str) -> None:
        known, leaves = self.model.known, self.model.leaves
        DefaultParamsWriter.saveMetadata(self.model, path, self.sparkSession)
        parts = [(start, known[:, :, start:start + BINS_A_ROW].tobytes()) for start in range(0, known.shape[2], BINS_A_ROW)]
        self.sparkSession.createDataFrame(parts, "start int, known binary").write.parquet(f"{path}/categories")
        self.sparkSession.createDataFrame([(tree, shares.tolist()) for tree, shares in enumerate(leaves)],
                                          "tree int, leaves array<array<double>>").write.parquet(f"{path}/leaves")


class _ForestReader(MLReader):
    def load(self, path: str) -> CategoryForestModel:
        spark = self.sparkSession
        leaves = np.array([row.leaves for row in spark.read.parquet(f"{path}/leaves").orderBy("tree").collect()])
        parts = spark.read.parquet(f"{path}/categories").orderBy("start").collect()
        known = np.concatenate([np.frombuffer(row.known, np.uint32).reshape(2, len(leaves), -1) for row in parts], axis=2)
        model = CategoryForestModel(known, leaves)
        metadata = DefaultParamsReader.loadMetadata(path, spark)
        model._resetUid(metadata["uid"])
        DefaultParamsReader.getAndSetParams(model, metadata)
        return model
