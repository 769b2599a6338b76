"""Behavioural customer segmentation with k-means, and a PCA projection of the customers.

Both use the standardised numeric features of the rows in which all of those features are finite.
"""

from collections.abc import Callable, Sequence
from functools import cmp_to_key
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loyalens.ml.blocks import Statistic, summing
from loyalens.ml.encoding import (
    InputFeature,
    encode_dense,
    scaling_stats,
    build_scaled_inputs,
    weighted_sum,
)
from loyalens.ml.model import Model
from loyalens.ml.scoring import nearest_segment
from loyalens.ml.training import DEFAULT_SETTINGS, Hyperparameters
from loyalens.operators.cleaning import filter_finite_features
from loyalens.schemas import CHURN_LABEL, NUMERIC_FEATURES

# A k-means run has converged once the sum of its squared centroid shifts, in standard deviations, is below this.
CENTROID_TOLERANCE = 1e-4
# Means that are closer than this, in standard deviations, differ only by rounding error.
TIE_TOLERANCE = 1e-9
# Number of candidates sampled for each initial centroid after the first; the best one is kept.
INIT_CANDIDATES = 3

# One aggregation over all rows. Each row holds its features, a constant 1, and a hash.
AggregationPass = Callable[..., np.ndarray]


def assign_segments(df: DataFrame, model: Model) -> DataFrame:
    """Filter to rows with finite features and add a ``segment`` column."""
    return filter_finite_features(df).withColumn("segment", nearest_segment(model))


def segment_profiles(segmented_df: DataFrame, decimals: int = 2) -> DataFrame:
    """Return each segment's size and the means of its unscaled features, rounded half-even."""
    means = [F.bround(F.avg(name), decimals).alias(name) for name in NUMERIC_FEATURES]
    return segmented_df.groupBy("segment").agg(F.count("*").alias("customers"), *means)


def segment_transitions(
    baseline_df: DataFrame, snapshots_df: DataFrame, model: Model
) -> DataFrame:
    """Return the customer count and churn rate of each segment transition per snapshot date.

    ``from_segment`` is the segment of the customer's previous segmented row, which may be in ``baseline_df``, or
    -1 if there is none. ``share`` is relative to all customers with the same ``from_segment`` on that date.
    """
    segmented_df = assign_segments(snapshots_df, model).select(
        "customer_id", "snapshot_date", "segment", CHURN_LABEL
    )
    initial_df = assign_segments(baseline_df, model).select("customer_id", "segment")
    customer_window = Window.partitionBy("customer_id").orderBy(
        F.asc_nulls_first("snapshot_date")
    )
    transitions_df = segmented_df.unionByName(
        initial_df, allowMissingColumns=True
    ).withColumn("from_segment", F.lag("segment", default=-1).over(customer_window))
    summary_df = (
        transitions_df.filter("snapshot_date IS NOT NULL")
        .groupBy("snapshot_date", "from_segment", F.col("segment").alias("to_segment"))
        .agg(
            F.count("*").alias("customers"),
            F.expr(
                f"avg({CHURN_LABEL}) FILTER (WHERE {CHURN_LABEL} IN (0, 1)) AS churn_rate"
            ),
        )
    )
    share = F.col("customers") / F.sum("customers").over(
        Window.partitionBy("snapshot_date", "from_segment")
    )
    return summary_df.select(
        *summary_df.drop("churn_rate").columns, share.alias("share"), "churn_rate"
    )


def _sample_centroid_candidates(
    aggregate: AggregationPass, centroid_sets: np.ndarray, salts: np.ndarray | None
) -> tuple[np.ndarray, np.ndarray]:
    """Return each centroid set's cost and one row per salt, sampled in proportion to squared distance to the set.

    Each row gets an exponential variate from its hash and the salt, and the highest distance-to-variate ratio is
    selected. This is exact weighted sampling under any partitioning. Without salts, the farthest row is selected.
    """
    num_sets, _, num_features = centroid_sets.shape

    def sample_block(block: np.ndarray) -> np.ndarray:
        points = block[:, :num_features]
        hashes = block[:, -1].astype(np.int64).view(np.uint64)
        unique_centroids, inverse = np.unique(
            centroid_sets.reshape(-1, num_features), axis=0, return_inverse=True
        )
        distances = np.array(
            [((points - centroid) ** 2).sum(axis=1) for centroid in unique_centroids]
        )
        results = []
        for set_idx, centroid_ids in enumerate(
            inverse.reshape(centroid_sets.shape[:2])
        ):
            min_distances = (
                distances[centroid_ids].min(axis=0)
                if len(centroid_ids)
                else np.ones(len(points))
            )
            priorities = min_distances[None]
            if salts is not None:
                bits = hashes * salts[set_idx, :, None]
                bits = (bits ^ (bits >> 32)) * salts[set_idx, :, None]
                priorities = min_distances / -np.log(((bits >> 12) + 0.5) / 2**52)
            costs = np.full(len(priorities), min_distances.sum())
            results.append(
                np.column_stack(
                    [costs, priorities.max(axis=1), points[priorities.argmax(axis=1)]]
                )
            )
        return np.array(results)

    def merge(first: np.ndarray, second: np.ndarray) -> np.ndarray:
        first = first.reshape(-1, num_features + 2)
        second = second.reshape(-1, num_features + 2)
        selected = np.where(first[:, 1:2] >= second[:, 1:2], first, second)
        return np.column_stack([first[:, 0] + second[:, 0], selected[:, 1:]]).ravel()

    results = aggregate(sample_block, merge).reshape(num_sets, -1, num_features + 2)
    return results[:, 0, 0], results[..., 2:]


def _init_centroids(
    aggregate: AggregationPass, num_features: int, settings: Hyperparameters
) -> np.ndarray:
    """Initialise centroids with greedy k-means++ over all rows, sharing each pass across all runs.

    One pass computes the cost of each candidate centroid and, for each, samples candidates for the next centroid.
    """
    rng = np.random.default_rng(settings.seed)
    num_runs = settings.kmeans_starts
    candidates = np.zeros((num_runs, 0, num_features))
    while True:
        salts = (
            rng.integers(
                2**64,
                size=(len(candidates), INIT_CANDIDATES if candidates.size else 1),
                dtype=np.uint64,
            )
            | 1
        )
        costs, samples = _sample_centroid_candidates(aggregate, candidates, salts)
        best = costs.reshape(num_runs, -1).argmin(axis=1) + np.arange(
            0, len(candidates), len(candidates) // num_runs
        )
        if candidates.shape[1] == settings.segments or not costs.any():
            return candidates[best]
        selected = np.repeat(candidates[best], samples.shape[1], axis=0)
        candidates = np.hstack([selected, samples[best].reshape(-1, 1, num_features)])


def _cluster_sums(centroid_sets: np.ndarray) -> Statistic:
    """Build a statistic that returns the feature sums, followed by the row count, for each run and cluster."""
    # The nearest centroid c is the one with the largest x . c - |c|^2 / 2.
    hyperplanes = np.dstack([centroid_sets, -(centroid_sets**2).sum(axis=2) / 2])
    cluster_ids = np.arange(centroid_sets.shape[1])[:, None]

    def sum_block(block: np.ndarray) -> np.ndarray:
        rows = block[:, :-1]
        return np.array(
            [
                ((rows @ coef.T).argmax(axis=1) == cluster_ids).astype(float) @ rows
                for coef in hyperplanes
            ]
        )

    return sum_block


def _compare_centroids(first: np.ndarray, second: np.ndarray) -> float:
    return next((diff for diff in first - second if abs(diff) > TIE_TOLERANCE), 0)


def _run_lloyd(
    initial_centroids: np.ndarray, aggregate: AggregationPass, max_iterations: int
) -> np.ndarray:
    """Run Lloyd's algorithm from all initialisations at once and return the best run's centroids, sorted.

    The centroid of an empty cluster is relocated to the row that is farthest from any centroid.
    """
    centroids = initial_centroids.copy()
    means = initial_centroids.copy()
    sizes = np.zeros((*initial_centroids.shape[:2], 1))
    active = np.ones(len(initial_centroids), bool)
    for _ in range(max_iterations):
        centroids[active] = means[active]
        sums = aggregate(_cluster_sums(centroids[active])).reshape(
            active.sum(), initial_centroids.shape[1], -1
        )
        sizes[active] = counts = sums[..., -1:]
        means[active] = np.divide(
            sums[..., :-1], counts, out=centroids[active], where=counts > 0
        )
        active = ((means - centroids) ** 2).sum(axis=(1, 2)) > CENTROID_TOLERANCE
        reseed_runs = np.flatnonzero((sizes == 0).any(axis=(1, 2)))
        if len(reseed_runs):
            _, farthest = _sample_centroid_candidates(
                aggregate, means[reseed_runs], None
            )
            (
                means[reseed_runs, sizes[reseed_runs, :, 0].argmin(axis=1)],
                active[reseed_runs],
            ) = (farthest[:, 0], True)
        if not active.any():
            break
    # Maximising the between-cluster sum of squares minimises the within-cluster sum of squares.
    best = (sizes * means**2).sum(axis=(1, 2)).argmax()
    sort_key = cmp_to_key(_compare_centroids)
    return centroids[
        best,
        sorted(
            range(initial_centroids.shape[1]),
            key=lambda idx: sort_key(means[best, idx]),
        ),
    ]


def fit_segments(df: DataFrame, settings: Hyperparameters = DEFAULT_SETTINGS) -> Model:
    """Fit k-means from several initialisations and return the model with the lowest inertia.

    MLlib would scan the data separately for each run; here one pass updates all runs that have not converged.
    Segments are numbered by their mean features, compared in column order, so segment 0 is the most
    recently active and segment IDs stay roughly stable between fits.
    """
    df = filter_finite_features(df)
    stats, row_count = df.agg(scaling_stats(), F.count("*")).first()
    inputs = build_scaled_inputs(stats)
    row_hash = F.shiftright(F.xxhash64("customer_id", *NUMERIC_FEATURES), 11).cast(
        "double"
    )
    with summing(
        df,
        row_count,
        F.concat(encode_dense(inputs), F.array(F.lit(1.0), row_hash)),
        len(inputs) + 2,
    ) as aggregate:
        initial_centroids = _init_centroids(aggregate, len(inputs), settings)
        return Model(
            inputs,
            centroids=_run_lloyd(
                initial_centroids, aggregate, settings.kmeans_iterations
            ).tolist(),
        )


def principal_components(
    df: DataFrame, inputs: Sequence[InputFeature], num_components: int = 2
) -> list[Column]:
    """Return the PCA projection columns ``pca1``, ``pca2``, ... for inputs that are centred on ``df``.

    The covariance matrix takes one aggregation. Each eigenvector's sign is set so its largest loading is positive.
    """
    pairs = list(combinations_with_replacement(range(len(inputs)), 2))
    scaled_df = df.selectExpr(
        *[f"{feature.scaled_sql()} AS z{n}" for n, feature in enumerate(inputs)]
    )
    covariance = np.zeros((len(inputs), len(inputs)))
    covariance[tuple(zip(*pairs))] = scaled_df.selectExpr(
        *[f"avg(z{i} * z{j})" for i, j in pairs]
    ).first()

    components = []
    for eigenvector in np.linalg.eigh(covariance, UPLO="U").eigenvectors.T[::-1][
        :num_components
    ]:
        top_loading = eigenvector[np.abs(eigenvector).round(12).argmax()]
        components.append(
            weighted_sum(inputs, eigenvector * np.sign(top_loading)).alias(
                f"pca{len(components) + 1}"
            )
        )
    return components
