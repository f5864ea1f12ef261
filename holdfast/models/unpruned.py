"""Train unpruned MLlib random forest classifiers on rows that are bootstrapped and binned once.

MLlib's estimator prunes sibling leaves that predict the same class, which can erase all signal about
a rare class, and no parameter disables this. It also scans every row at every level of every tree,
although rows with the same class and bins are indistinguishable to a tree. This module therefore calls the training
steps directly, adding an aggregation that sums the bootstrap counts of such rows. The aggregation does not change the trees.

Those steps are private APIs, so their use is confined to this module and restricted to tested Spark versions.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Sequence
from functools import partial

from py4j.java_gateway import JavaClass, JavaObject, JavaPackage
from pyspark import StorageLevel
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.operators.preparation import Preparation
from holdfast.workspace import run_in_parallel

# Session config: minimum number of training rows for grouping by bins. It never affects the fitted model.
MIN_ROWS_TO_GROUP_KEY = "spark.holdfast.minRowsToGroup"

_DEFAULT_MIN_ROWS_TO_GROUP = 100_000
# Grouping takes about as long as training this many tree levels on all rows.
_GROUPING_COST = 1.5
_GROUPS_PER_TASK = 250_000
_MIN_SAMPLED_ROWS = 10_000
_TESTED_VERSIONS = ("4.1.",)


def fit_unpruned(
    learners: Sequence[RandomForestClassifier], train_df: DataFrame, class_count: int
) -> list[RandomForestClassificationModel]:
    """Fit one forest per learner. The learners may differ only in depth and leaf size.

    A split is kept only if its gain times its fraction of the total weight is at least ``minInfoGain``.
    """
    spark = train_df.sparkSession
    base_learner = learners[0]
    _require_tested_version(spark)
    jvm = spark._jvm
    ml = spark._jvm.org.apache.spark.ml
    to_java_level = spark.sparkContext._getJavaStorageLevel
    forest_impl = _get_scala_object(ml.tree.impl, "RandomForest")
    scala_none = jvm.scala.Option.empty()
    tree_count = base_learner.getNumTrees()
    subset_strategy = base_learner.getFeatureSubsetStrategy()
    seed = base_learner.getSeed()
    sources = [
        _find_source_estimator(learner, learners, class_count) for learner in learners
    ]
    strategies = {
        source: _build_strategy(source, train_df, class_count)
        for source in dict.fromkeys(sources)
    }

    dataset_utils = _get_scala_object(ml.util, "DatasetUtils")
    instances = dataset_utils.extractInstances(
        base_learner._to_java(), train_df._jdf, jvm.scala.Some(class_count)
    )
    # Vectors that do not fit in memory are faster to recompute than to read from disk.
    instances.persist(
        to_java_level(
            StorageLevel(
                useDisk=False, useMemory=True, useOffHeap=False, deserialized=True
            )
        )
    )
    try:
        build_metadata = ml.tree.impl.DecisionTreeMetadata.buildMetadata
        metadata = {
            source: build_metadata(instances, strategy, tree_count, subset_strategy)
            for source, strategy in strategies.items()
        }
        shared_metadata = metadata[sources[0]]
        splits = forest_impl.findSplits(instances, shared_metadata, seed)
        binned = ml.tree.impl.TreePoint.convertToTreeRDD(
            instances, splits, shared_metadata
        )
        samples = _draw_bootstrap_samples(spark, binned, base_learner)
        levels = sum(source.getMaxDepth() for source in strategies)
        if group_count := _estimate_groups_if_beneficial(
            spark, binned, shared_metadata.numExamples(), levels
        ):
            samples = _grouped(spark, samples, tree_count, group_count)
    finally:
        instances.unpersist(False)

    broadcast_splits = spark._jsc.broadcast(splits)
    prune = False
    size_limit = 0
    samples.persist(to_java_level(StorageLevel.MEMORY_AND_DISK_DESER))
    try:
        common_args = (
            tree_count,
            subset_strategy,
            seed,
            scala_none,
            prune,
            scala_none,
            size_limit,
        )
        training_jobs = [
            partial(
                forest_impl.runBagged,
                samples,
                metadata[source],
                broadcast_splits,
                strategy,
                *common_args,
            )
            for source, strategy in strategies.items()
        ]
        trees_by_source = dict(zip(strategies, run_in_parallel(spark, training_jobs)))
    finally:
        samples.unpersist(False)
        samples.cleanShuffleDependencies(False)
        broadcast_splits.destroy()
    depths = [
        math.inf if source is learner else learner.getMaxDepth()
        for learner, source in zip(learners, sources)
    ]
    model_builders = [
        partial(
            _build_pruned_model,
            spark,
            learner,
            trees_by_source[source],
            class_count,
            depth,
        )
        for learner, source, depth in zip(learners, sources, depths)
    ]
    return run_in_parallel(spark, model_builders)


def find_thresholds(
    encoded_df: DataFrame,
    preparation: Preparation,
    learner: RandomForestClassifier,
    class_count: int,
    row_count: int,
) -> list[list[float]]:
    """Return MLlib's split thresholds for each feature, building vectors only for the rows it would sample."""
    spark = encoded_df.sparkSession
    _require_tested_version(spark)
    spark_pkg = spark._jvm.org.apache.spark
    bins = min(learner.getMaxBins(), row_count)
    seed = learner.getSeed()
    fraction = min(1.0, max(bins * bins, _MIN_SAMPLED_ROWS) / row_count)
    sample_rdd = encoded_df._jdf.javaRDD().sample(
        False, fraction, spark_pkg.util.random.XORShiftRandom(seed).nextInt()
    )
    sample_df = DataFrame(
        spark._jsparkSession.createDataFrame(sample_rdd, encoded_df._jdf.schema()),
        spark,
    )
    features_df = preparation.with_ml_vector(sample_df, learner.getFeaturesCol())
    dataset_utils = _get_scala_object(spark_pkg.ml.util, "DatasetUtils")
    instances = dataset_utils.extractInstances(
        learner._to_java(), features_df._jdf, spark._jvm.scala.Some(class_count)
    )
    metadata = _sample_metadata(
        spark, learner, [bins] * preparation.width, class_count, fraction * row_count
    )
    splits = _get_scala_object(spark_pkg.ml.tree.impl, "RandomForest").findSplits(
        instances, metadata, seed
    )
    return [
        [split.threshold() for split in feature_splits] for feature_splits in splits
    ]


def bootstrap_counts(
    spark: SparkSession, learner: RandomForestClassifier, parts: int, rows_each: int
) -> DataFrame:
    """Return an array of per-tree bootstrap counts for each of the first ``rows_each`` rows of every partition."""
    index_rdd = spark._jsparkSession.range(0, parts * rows_each, 1, parts).rdd()
    spark_pkg = spark._jvm.org.apache.spark
    fields = {
        "datum": spark_pkg.sql.Encoders.LONG(),
        "subsampleCounts": "array<int>",
        "sampleWeight": "double",
    }
    encoder = _build_encoder(spark, spark_pkg.ml.tree.impl.BaggedPoint, **fields)
    return _table(
        spark, _draw_bootstrap_samples(spark, index_rdd, learner), encoder
    ).select("subsampleCounts")


def make_feature_sampler(
    spark: SparkSession,
    learner: RandomForestClassifier,
    thresholds: Sequence[Sequence[float]],
    class_count: int,
) -> Callable[[Sequence[int]], dict[int, Sequence[int]]]:
    """Return a function that samples candidate features for queued nodes, given their tree indices, oldest first.

    Its result maps queue positions to feature indices, in MLlib's split order. Omitted nodes must stay queued.
    """
    jvm = spark._jvm
    impl = spark._jvm.org.apache.spark.ml.tree.impl
    metadata = _sample_metadata(
        spark,
        learner,
        [len(feature_thresholds) + 1 for feature_thresholds in thresholds],
        class_count,
        1.0,
    )
    rng = jvm.scala.util.Random(learner.getSeed())
    max_memory_bytes = learner.getMaxMemoryInMB() << 20
    tuple_cls = jvm.scala.Tuple2
    learning_node = _get_scala_object(jvm.org.apache.spark.ml.tree, "LearningNode")
    array_to_string = jvm.java.util.Arrays.toString
    uses_all_features = not metadata.subsamplingFeatures()

    def sample_features(tree_indices: Sequence[int]) -> dict[int, Sequence[int]]:
        stack = jvm.scala.collection.mutable.ListBuffer()
        for position, tree_index in enumerate(tree_indices):
            stack.prepend(tuple_cls(tree_index, learning_node.emptyNode(position)))
        node_group = _get_scala_object(impl, "RandomForest").selectNodesToSplit(
            stack, max_memory_bytes, metadata, rng
        )
        selected_nodes = range(stack.length(), len(tree_indices))
        features_by_node = {}
        for tree_index in map(
            int, node_group._1().keysIterator().mkString(" ").split()
        ):
            node_info = node_group._2().apply(tree_index)
            for node_index in (
                i for i in reversed(selected_nodes) if tree_indices[i] == tree_index
            ):
                subset = node_info.apply(node_index).featureSubset()
                features_by_node[node_index] = (
                    range(len(thresholds))
                    if uses_all_features
                    else json.loads(array_to_string(subset.get()))
                )
        return features_by_node

    return sample_features


def build_mllib_model(
    spark: SparkSession,
    learner: RandomForestClassifier,
    roots: Sequence[dict],
    width: int,
    class_count: int,
) -> RandomForestClassificationModel:
    """Convert the trees returned by ``Blocks.grow`` to an MLlib model."""
    spark_pkg = spark._jvm.org.apache.spark
    java_double = spark._jvm.double
    leaf_cls = spark_pkg.ml.tree.LeafNode
    internal_cls = spark_pkg.ml.tree.InternalNode
    split_cls = spark_pkg.ml.tree.ContinuousSplit
    gini_cls = spark_pkg.mllib.tree.impurity.GiniCalculator

    def build_node(node: dict) -> JavaObject:
        label_counts = node["classes"]
        common_args = (float(label_counts.index(max(label_counts))), node["impurity"])
        stats = gini_cls(
            _to_java_array(spark, java_double, label_counts), int(sum(label_counts))
        )
        if "children" not in node:
            return leaf_cls(*common_args, stats)
        return internal_cls(
            *common_args,
            node["gain"],
            *map(build_node, node["children"]),
            split_cls(node["slot"], node["threshold"]),
            stats,
        )

    tree_cls = spark_pkg.ml.classification.DecisionTreeClassificationModel
    return _build_pruned_model(
        spark,
        learner,
        [tree_cls(build_node(root), width, class_count) for root in roots],
        class_count,
        math.inf,
    )


def _require_tested_version(spark: SparkSession) -> None:
    if not spark.version.startswith(_TESTED_VERSIONS):
        raise RuntimeError(
            f"forests are tested on Spark {', '.join(_TESTED_VERSIONS)}x, not on {spark.version}"
        )


def _sample_metadata(
    spark: SparkSession,
    learner: RandomForestClassifier,
    bins: Sequence[int],
    class_count: int,
    weight: float,
) -> JavaObject:
    """Build metadata for dense vectors with this total weight. The row count is 1 so that MLlib does not resample."""
    jvm = spark._jvm
    immutable = spark._jvm.scala.collection.immutable
    no_categories = (
        _get_scala_object(immutable, "Map").empty(),
        _get_scala_object(immutable, "Set").empty(),
    )
    data_args = (
        len(bins),
        1,
        weight,
        class_count,
        max(bins),
        *no_categories,
        _to_java_array(spark, jvm.int, bins),
    )
    stopping_args = (
        learner.getMinInstancesPerNode(),
        learner.getMinWeightFractionPerNode(),
        learner.getMinInfoGain(),
    )
    tree_args = (
        learner.getMaxDepth(),
        *stopping_args,
        learner.getNumTrees(),
        int(learner.getFeatureSubsetStrategy()),
    )
    return jvm.org.apache.spark.ml.tree.impl.DecisionTreeMetadata(
        *data_args, None, None, *tree_args
    )


def _to_java_array(
    spark: SparkSession, kind: JavaClass, values: Sequence[float]
) -> JavaObject:
    array = spark.sparkContext._gateway.new_array(kind, len(values))
    for i, value in enumerate(values):
        array[i] = value
    return array


def _find_source_estimator(
    learner: RandomForestClassifier,
    learners: Sequence[RandomForestClassifier],
    class_count: int,
) -> RandomForestClassifier:
    """Return the deepest learner whose trees can be truncated to produce this learner's trees.

    MLlib samples candidate features level by level, provided the statistics of a whole level fit its memory limit.
    """
    node_bytes = (
        8 * class_count * learner.getMaxBins() * int(learner.getFeatureSubsetStrategy())
    )
    if (
        learner.getNumTrees() * 2 ** learner.getMaxDepth() * node_bytes
        > learner.getMaxMemoryInMB() << 20
    ):
        return learner
    compatible_learners = [
        other
        for other in learners
        if other.getMinInstancesPerNode() == learner.getMinInstancesPerNode()
    ]
    return max(compatible_learners, key=RandomForestClassifier.getMaxDepth)


def _build_strategy(
    learner: RandomForestClassifier, train_df: DataFrame, class_count: int
) -> JavaObject:
    spark_pkg = train_df.sparkSession._jvm.org.apache.spark
    java_learner = learner._to_java()
    features_field = train_df._jdf.schema().apply(learner.getFeaturesCol())
    categorical_features = spark_pkg.ml.util.MetadataUtils.getCategoricalFeatures(
        features_field
    )
    algo = spark_pkg.mllib.tree.configuration.Algo.Classification()
    strategy = java_learner.getOldStrategy(
        categorical_features, class_count, algo, java_learner.getOldImpurity()
    )
    getattr(strategy, "bootstrap_$eq")(learner.getBootstrap())
    return strategy


def _draw_bootstrap_samples(
    spark: SparkSession, binned: JavaObject, learner: RandomForestClassifier
) -> JavaObject:
    """Return each row with its weight and per-tree bootstrap counts."""
    bagged_point_cls = spark._jvm.org.apache.spark.ml.tree.impl.BaggedPoint
    unit_weight_fn = getattr(bagged_point_cls, "convertToBaggedRDD$default$5")()
    rate = learner.getSubsamplingRate()
    tree_count = learner.getNumTrees()
    samples = bagged_point_cls.convertToBaggedRDD(
        binned,
        rate,
        tree_count,
        learner.getBootstrap(),
        unit_weight_fn,
        learner.getSeed(),
    )
    if not learner.isSet(learner.weightCol):
        return samples
    return _to_weighted_sample_rdd(_table(spark, samples, _sample_encoder(spark)))


def _estimate_groups_if_beneficial(
    spark: SparkSession, binned: JavaObject, row_count: int, levels: int
) -> int | None:
    """Return the approximate number of distinct binned rows, or None if grouping would cost more than it saves."""
    if row_count < int(
        spark.conf.get(MIN_ROWS_TO_GROUP_KEY, str(_DEFAULT_MIN_ROWS_TO_GROUP))
    ):
        return None
    binned_df = _table(spark, binned, _row_encoder(spark))
    (group_count,) = binned_df.agg(
        F.approx_count_distinct(F.xxhash64(*binned_df.columns))
    ).first()
    return (
        group_count
        if levels * (row_count - group_count) > _GROUPING_COST * row_count
        else None
    )


def _grouped(
    spark: SparkSession, samples: JavaObject, tree_count: int, group_count: int
) -> JavaObject:
    """Group samples by class and feature bins, summing their bootstrap counts."""
    # Pack the 32-bit counts of two trees into one 64-bit sum to halve the size of the shuffled rows.
    count_exprs = [
        *(f"bigint(subsampleCounts[{tree}])" for tree in range(tree_count)),
        "0L",
    ]
    packed_sums = [
        F.expr(f"sum({low} + shiftleft({high}, 32)) AS pair{pair}")
        for pair, (low, high) in enumerate(zip(count_exprs[::2], count_exprs[1::2]))
    ]
    unpacked_sums = (
        f"int(shiftright(pair{tree // 2}, {tree % 2 * 32}) & {2**32 - 1})"
        for tree in range(tree_count)
    )
    # Every task emits counts for all nodes of a level, so use as few partitions as will keep all cores busy.
    cores = spark.sparkContext.defaultParallelism
    partition_count = cores * math.ceil(group_count / (cores * _GROUPS_PER_TASK))
    grouped_df = (
        _table(spark, samples, _sample_encoder(spark))
        .groupBy("datum")
        .agg(*packed_sums)
        .repartition(partition_count, "datum")
    )
    return _to_weighted_sample_rdd(
        grouped_df.selectExpr(
            "datum", f"array({', '.join(unpacked_sums)}) AS subsampleCounts"
        )
    )


def _build_pruned_model(
    spark: SparkSession,
    learner: RandomForestClassifier,
    grown: Sequence[JavaObject],
    class_count: int,
    depth: float,
) -> RandomForestClassificationModel:
    """Build a model from trained trees, truncating them to ``depth`` and pruning low-gain splits."""
    ml = spark._jvm.org.apache.spark.ml
    min_decrease = learner.getMinInfoGain()
    leaf_cls = ml.tree.LeafNode
    internal_cls = ml.tree.InternalNode

    def prune_node(
        node: JavaObject, min_gain: float, remaining_depth: float
    ) -> JavaObject:
        if not node.numDescendants():
            return node
        stats = node.impurityStats()
        if not remaining_depth or node.gain() * stats.count() < min_gain:
            return leaf_cls(node.prediction(), node.impurity(), stats)
        children = (
            prune_node(child, min_gain, remaining_depth - 1)
            for child in (node.leftChild(), node.rightChild())
        )
        return internal_cls(
            node.prediction(),
            node.impurity(),
            node.gain(),
            *children,
            node.split(),
            stats,
        )

    tree_cls = ml.classification.DecisionTreeClassificationModel
    feature_count = grown[0].numFeatures()
    trees = spark.sparkContext._gateway.new_array(tree_cls, len(grown))
    for i, tree in enumerate(grown):
        if min_decrease or depth < math.inf:
            root = tree.rootNode()
            tree = tree_cls(
                prune_node(root, min_decrease * root.impurityStats().count(), depth),
                feature_count,
                class_count,
            )
        trees[i] = tree
    forest = ml.classification.RandomForestClassificationModel(
        learner.uid, trees, feature_count, class_count
    )
    return learner._copyValues(RandomForestClassificationModel(forest))


def _table(spark: SparkSession, objects: JavaObject, encoder: JavaObject) -> DataFrame:
    return DataFrame(spark._jsparkSession.createDataset(objects, encoder), spark)


def _to_weighted_sample_rdd(df: DataFrame) -> JavaObject:
    weighted_df = df.withColumn("sampleWeight", F.col("datum.weight"))
    return getattr(weighted_df._jdf, "as")(_sample_encoder(df.sparkSession)).rdd()


def _row_encoder(spark: SparkSession) -> JavaObject:
    tree_point_cls = spark._jvm.org.apache.spark.ml.tree.impl.TreePoint
    return _build_encoder(
        spark,
        tree_point_cls,
        label="double",
        binnedFeatures="array<int>",
        weight="double",
    )


def _sample_encoder(spark: SparkSession) -> JavaObject:
    bagged_point_cls = spark._jvm.org.apache.spark.ml.tree.impl.BaggedPoint
    return _build_encoder(
        spark,
        bagged_point_cls,
        datum=_row_encoder(spark),
        subsampleCounts="array<int>",
        sampleWeight="double",
    )


def _build_encoder(
    spark: SparkSession, kind: JavaClass, **arguments: str | JavaObject
) -> JavaObject:
    """Build an encoder that converts between instances of a JVM class and rows of its constructor arguments."""
    jvm = spark._jvm
    sql = spark._jvm.org.apache.spark.sql
    scala_none = spark._jvm.scala.Option.empty()
    array_encoder_cls, field_cls, product_encoder_cls = (
        getattr(sql.catalyst.encoders, f"AgnosticEncoders${name}")
        for name in ("ArrayEncoder", "EncoderField", "ProductEncoder")
    )
    encoders_by_type = {
        "double": sql.Encoders.scalaDouble(),
        "array<int>": array_encoder_cls(sql.Encoders.scalaInt(), False),
    }
    fields = [
        field_cls(
            name,
            encoders_by_type[spec] if isinstance(spec, str) else spec,
            False,
            sql.types.Metadata.empty(),
            scala_none,
            scala_none,
        )
        for name, spec in arguments.items()
    ]
    class_tag = _get_scala_object(jvm.scala.reflect, "ClassTag").apply(
        kind._java_lang_class
    )
    return product_encoder_cls(class_tag, jvm.PythonUtils.toSeq(fields), scala_none)


def _get_scala_object(package: JavaPackage, name: str) -> JavaObject:
    return getattr(getattr(package, f"{name}$"), "MODULE$")
