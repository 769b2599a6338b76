"""Churn and revenue model training. Each learner is fitted on all training rows and returns a ``Model``."""

import math
from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial
from itertools import chain, repeat

import numpy as np
from pyspark.ml.classification import (
    GBTClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.regression import GBTRegressor, LinearRegression, RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loyalens.ml import bagging, boosting, encoding
from loyalens.ml.blocks import Statistic, summing
from loyalens.ml.encoding import InputFeature
from loyalens.ml.model import Model
from loyalens.ml.trees import Tree
from loyalens.runtime import (
    checkpoint_df,
    run_concurrently,
    scratch_folder,
    compute_task_count,
)

# Newton's method converges quadratically, so the error after a step this small is negligible.
NEWTON_TOLERANCE = 1e-6
# Each task accumulates a full Hessian, which becomes too expensive beyond this many features.
NEWTON_MAX_INPUTS = 256

# Each tree-training task builds full histograms, so it needs enough rows to justify the overhead.
BOOSTING_ROWS_PER_TASK = 6_000
FOREST_ROWS_PER_TASK = 150_000
MAX_ROWS_PER_TASK = 500_000
# MLlib samples rows per partition, so these are fixed to keep the model independent of the core count.
PREFERRED_TASKS = 16
FOREST_PARTS = 8
# Below this sampling rate, the trees' samples overlap too little to benefit from training in shared passes.
MIN_SHARED_DRAW_RATE = 0.1
# Beyond this many rows, MLlib's boosting spends more time processing rows than scheduling jobs.
MLLIB_MAX_BOOSTING_ROWS = 100_000
MLLIB_MAX_DEPTH = 30
# Histogram memory budget per random forest task.
FOREST_HISTOGRAM_MB = 32


@dataclass(frozen=True)
class Hyperparameters:
    """Hyperparameters for all learners. The defaults are the production values."""

    seed: int = 42
    test_share: float = 0.25
    logistic_iterations: int = 1500
    elastic_net_strength: float = 0.05
    elastic_net_l1_share: float = 0.3
    trees: int = 250
    # Split candidates per numeric feature.
    bins: int = 64
    max_categories: int = encoding.DEFAULT_MAX_CATEGORIES
    # Random forest trees grow until their leaves are too small to split.
    forest_depth: int = MLLIB_MAX_DEPTH
    # Each tree's bootstrap sample is the size of the training set, capped at this many rows. A fully grown
    # tree has about one node per three rows, so this bounds the size of the model that every scoring task holds.
    forest_rows: int = 5_000
    churn_leaf_rows: int = 4
    value_leaf_rows: int = 3
    boosting_depth: int = 4
    learning_rate: float = 0.05
    # Subsampling rate for boosting, applied to both rows per tree and features per split.
    draw_share: float = 0.85
    segments: int = 4
    kmeans_starts: int = 20
    kmeans_iterations: int = 300


DEFAULT_SETTINGS = Hyperparameters()


@dataclass(frozen=True)
class TrainingSet:
    """Complete rows with a ``label`` column, and the preprocessing fitted on them."""

    inputs: list[InputFeature]
    rows: DataFrame
    size: int
    label_mean: float
    label_deviation: float

    def source_rows(self) -> DataFrame:
        source_cols = dict.fromkeys(feature.source_column for feature in self.inputs)
        return self.rows.select("customer_id", *source_cols, "label")

    def vectors(self) -> DataFrame:
        # Set the vector size in the metadata so MLlib does not run a job to infer it.
        metadata = {"ml_attr": {"num_attrs": len(self.inputs)}}
        features = encoding.encode_vector(self.inputs).alias(
            "features", metadata=metadata
        )
        return self.rows.select("customer_id", features, "label")

    def pinned_vectors(self, min_rows_per_task: int) -> DataFrame:
        """Checkpoint ``vectors`` with deterministic partitioning and order, so seeded sampling is reproducible."""
        num_partitions = compute_task_count(
            self.size, min_rows_per_task, MAX_ROWS_PER_TASK, PREFERRED_TASKS
        )
        partitioned_df = self.vectors().repartition(num_partitions, "customer_id")
        return checkpoint_df(
            partitioned_df.sortWithinPartitions("customer_id", "label", "features")
        )


def prepare_training_set(
    rows: DataFrame, label: str, settings: Hyperparameters = DEFAULT_SETTINGS
) -> TrainingSet:
    """Fit feature scaling and one-hot encoding on complete, labelled rows."""
    (moments, *summary), one_hot_inputs = run_concurrently(
        rows.sparkSession,
        rows.agg(
            encoding.scaling_stats(), F.count("*"), F.avg(label), F.stddev_pop(label)
        ).first,
        lambda: encoding.fit_one_hot_encoding(
            rows, max_categories=settings.max_categories
        ),
    )
    inputs = encoding.build_scaled_inputs(moments) + one_hot_inputs
    return TrainingSet(
        inputs, rows.withColumn("label", F.col(label).cast("double")), *summary
    )


def _log_loss_terms(coef: np.ndarray) -> Statistic:
    """Build a statistic that sums the log loss, gradient and Hessian of rows ending in a constant 1 and the label."""

    def compute_terms(block: np.ndarray) -> np.ndarray:
        design, labels = block[:, :-1], block[:, -1]
        log_odds = design @ coef
        normaliser = np.logaddexp(0, log_odds)
        probs = np.exp(log_odds - normaliser)
        hessian = (design.T * (probs * (1 - probs))) @ design
        return np.hstack(
            [
                (normaliser - labels * log_odds).sum(),
                (probs - labels) @ design,
                hessian.ravel(),
            ]
        )

    return compute_terms


def fit_logistic(
    training: TrainingSet, settings: Hyperparameters = DEFAULT_SETTINGS
) -> Model:
    """Fit logistic regression, minimising the summed log loss plus half the sum of the squared weights.

    A full one-hot encoding is collinear with the intercept and the regularisation is weak, so a quasi-Newton
    solver such as MLlib's needs hundreds of passes here. Newton's method converges in about seven.
    High-dimensional models still fall back to MLlib, using sparse vectors.
    """
    if not 0 < training.label_mean < 1:
        raise ValueError(
            "A churn model needs both customers who left and customers who stayed."
        )
    if len(training.inputs) > NEWTON_MAX_INPUTS:
        mllib_model = LogisticRegression(
            regParam=1 / training.size,
            standardization=False,
            maxIter=settings.logistic_iterations,
            tol=1e-10,
        ).fit(training.vectors())
        return Model(
            training.inputs,
            mllib_model.intercept,
            mllib_model.coefficients.toArray().tolist(),
        )
    dim = len(training.inputs) + 1
    l2_mask = np.append(np.ones(dim - 1), 0.0)
    coef = np.zeros(dim)
    step = np.zeros(dim)
    best_loss = math.inf
    coef[-1] = math.log(training.label_mean / (1 - training.label_mean))

    values = F.concat(
        encoding.encode_dense(training.inputs), F.expr("array(1D, label)")
    )
    with summing(training.rows, training.size, values, dim + 1) as aggregate:
        for _ in range(settings.logistic_iterations):
            trial_coef = coef + step
            (loss,), gradient, hessian = np.split(
                aggregate(_log_loss_terms(trial_coef)), [1, dim + 1]
            )
            loss += l2_mask @ trial_coef**2 / 2
            if loss > best_loss and not math.isclose(loss, best_loss):
                step /= 2
                continue
            coef, best_loss = trial_coef, loss
            step = -np.linalg.solve(
                hessian.reshape(dim, dim) + np.diag(l2_mask),
                gradient + l2_mask * trial_coef,
            )
            if np.abs(step).max() < NEWTON_TOLERANCE:
                break
    *weights, intercept = (coef + step).tolist()
    return Model(training.inputs, intercept, weights)


def fit_elastic_net(
    training: TrainingSet, settings: Hyperparameters = DEFAULT_SETTINGS
) -> Model:
    """Fit an elastic net, minimising half the mean squared error plus ``l1 * sum(|w|) + l2 / 2 * sum(w ** 2)``."""
    l1 = settings.elastic_net_strength * settings.elastic_net_l1_share
    # MLlib divides the L2 penalty by the label's standard deviation, so multiply by it here to compensate.
    l2 = (settings.elastic_net_strength - l1) * training.label_deviation
    mllib_model = LinearRegression(
        regParam=l1 + l2,
        elasticNetParam=l1 / (l1 + l2) if l1 else 0.0,
        standardization=False,
        maxIter=10_000,
        tol=1e-12,
    ).fit(training.vectors())
    return Model(
        training.inputs,
        mllib_model.intercept,
        mllib_model.coefficients.toArray().tolist(),
    )


def _export_trees(
    spark: SparkSession, ensemble, scales: Iterable[float], leaf: str = "prediction"
) -> list[Tree]:
    """Save an MLlib ensemble and read its tree nodes back, as PySpark offers no other access to them."""
    with scratch_folder(spark, "ensemble") as temp_dir:
        ensemble.write().session(spark).save(temp_dir)
        nodes_df = spark.read.parquet(f"{temp_dir}/data").select("treeID", "nodeData.*")
        nodes = nodes_df.selectExpr(
            "treeID",
            "id",
            "IF(leftChild < 0, NULL, split.featureIndex) AS input_no",
            "get(split.leftCategoriesOrThreshold, 0) AS threshold",
            "leftChild AS left_no",
            "rightChild AS right_no",
            f"{leaf} AS leaf_value",
        ).toArrow()
    nodes = nodes.sort_by([("treeID", "ascending"), ("id", "ascending")])
    tree_offsets = np.flatnonzero(nodes["id"].to_numpy() == 0)[1:]
    trees = map(
        Tree.from_nodes,
        *[np.split(nodes[name].to_numpy(), tree_offsets) for name in Tree._fields],
    )
    return [
        tree._replace(leaf_value=tree.leaf_value * scale)
        for tree, scale in zip(trees, scales)
    ]


def _fit_forest_trees(
    training: TrainingSet,
    weight: Column,
    min_leaf_rows: int,
    settings: Hyperparameters,
    *,
    classifies: bool,
) -> list[Tree]:
    """Fit trees whose scaled outputs sum to the forest's mean. Classifiers use sqrt(num_features) features per split.

    The trees are independent. On a large dataset each is trained on its own bootstrap sample, and on a small one
    MLlib trains several batches of trees concurrently. That keeps the cores busy with few partitions, and each
    batch's histograms are small enough to update quickly.
    """
    spark = training.rows.sparkSession
    num_batches = min(FOREST_PARTS, settings.trees)
    num_features = len(training.inputs)
    sampling_rate = min(1.0, settings.forest_rows / training.size)
    if sampling_rate < MIN_SHARED_DRAW_RATE:
        features_per_split = (
            math.ceil(math.sqrt(num_features)) if classifies else num_features
        )
        params = bagging.TreeParams(
            settings.forest_depth,
            settings.bins,
            min_leaf_rows,
            features_per_split,
            classifies,
        )
        weighted_df = training.source_rows().withColumn("weight", weight)
        trees = bagging.grow_trees(
            weighted_df,
            training.inputs,
            sampling_rate,
            settings.trees,
            params,
            settings.seed,
        )
        return [
            tree._replace(leaf_value=tree.leaf_value / len(trees)) for tree in trees
        ]

    churn_prob_sql = (
        "nvl(get(impurityStats, 1) / (impurityStats[0] + get(impurityStats, 1)), 0)"
    )
    estimator, leaf = (
        (RandomForestClassifier, churn_prob_sql)
        if classifies
        else (RandomForestRegressor, "prediction")
    )
    vectors_df = training.pinned_vectors(FOREST_ROWS_PER_TASK).withColumn(
        "weight", weight
    )

    def fit_batch(batch_idx: int) -> list[Tree]:
        mllib_model = estimator(
            numTrees=len(range(batch_idx, settings.trees, num_batches)),
            maxDepth=settings.forest_depth,
            maxBins=settings.bins,
            minInstancesPerNode=min_leaf_rows,
            featureSubsetStrategy="sqrt" if classifies else "all",
            maxMemoryInMB=FOREST_HISTOGRAM_MB,
            bootstrap=True,
            subsamplingRate=sampling_rate,
            # MLlib adds the partition index to the seed, so the batch seeds must be far apart.
            seed=settings.seed + (batch_idx << 32),
            weightCol="weight",
            cacheNodeIds=True,
        ).fit(vectors_df)
        return _export_trees(spark, mllib_model, repeat(1 / settings.trees), leaf)

    return list(
        chain(
            *run_concurrently(
                spark,
                *[partial(fit_batch, batch_idx) for batch_idx in range(num_batches)],
            )
        )
    )


def _fit_boosted_trees(
    training: TrainingSet, settings: Hyperparameters, *, classifies: bool
) -> Model:
    """Fit boosted trees. The first is fitted to the labels at full weight, replacing a constant initial prediction.

    Small datasets use MLlib, and large ones use an equivalent implementation on cached, binned features.
    """
    if training.size > MLLIB_MAX_BOOSTING_ROWS:
        tree_args = settings.trees, settings.boosting_depth, settings.bins
        params = boosting.BoostingParams(
            *tree_args, settings.learning_rate, settings.draw_share, classifies
        )
        trees = boosting.grow_trees(
            training.source_rows(),
            training.size,
            training.inputs,
            params,
            settings.seed,
        )
        return Model(training.inputs, trees=trees)

    # MLlib's margin is half the log-odds, so it is doubled.
    estimator, scale = (GBTClassifier, 2) if classifies else (GBTRegressor, 1)
    mllib_model = estimator(
        maxIter=settings.trees,
        maxDepth=settings.boosting_depth,
        maxBins=settings.bins,
        # MLlib's losses, and therefore its gradients, are twice the usual ones, so halve the learning rate.
        stepSize=settings.learning_rate / 2,
        subsamplingRate=settings.draw_share,
        featureSubsetStrategy=str(settings.draw_share),
        seed=settings.seed,
    ).fit(training.pinned_vectors(BOOSTING_ROWS_PER_TASK))
    scales = [scale * weight for weight in mllib_model.treeWeights]
    return Model(
        training.inputs,
        trees=_export_trees(training.rows.sparkSession, mllib_model, scales),
    )


def fit_churn_forest(
    training: TrainingSet, settings: Hyperparameters = DEFAULT_SETTINGS
) -> Model:
    """Fit a random forest classifier with balanced class weights."""
    class_frequency = F.when(F.col("label") == 1, training.label_mean).otherwise(
        1 - training.label_mean
    )
    trees = _fit_forest_trees(
        training,
        1 / (2 * class_frequency),
        settings.churn_leaf_rows,
        settings,
        classifies=True,
    )
    return Model(training.inputs, trees=trees, outputs_probability=True)


def fit_value_forest(
    training: TrainingSet, settings: Hyperparameters = DEFAULT_SETTINGS
) -> Model:
    """Fit a random forest regressor with squared error loss, considering all features at every split."""
    trees = _fit_forest_trees(
        training, F.lit(1.0), settings.value_leaf_rows, settings, classifies=False
    )
    return Model(training.inputs, trees=trees)


def fit_churn_boosted(
    training: TrainingSet, settings: Hyperparameters = DEFAULT_SETTINGS
) -> Model:
    """Fit a gradient-boosted tree classifier with log loss."""
    return _fit_boosted_trees(training, settings, classifies=True)


def fit_value_boosted(
    training: TrainingSet, settings: Hyperparameters = DEFAULT_SETTINGS
) -> Model:
    """Fit a gradient-boosted tree regressor with squared error loss."""
    return _fit_boosted_trees(training, settings, classifies=False)
