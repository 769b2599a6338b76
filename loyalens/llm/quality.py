"""A compression-based text quality classifier.

One Zstandard dictionary is trained on good texts and one on bad texts. A text compresses better with the dictionary
of the class it resembles, and a logistic function maps the normalised size difference to a probability. The
difference is a weak signal for very short or very repetitive text, where neither dictionary helps much, so text
length and compression ratio are included as additional features.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loyalens.llm.corpus import WorkerSingleton, text_or_empty, apply_text_kernel
from loyalens.runtime import run_concurrently, staged

_COMPRESSION_LEVEL = 3
_CHUNK_CHARS = 1024
_MIN_TRAINING_CHUNKS = 8
_MIN_TRAINING_BYTES = 4096
_RIDGE_PENALTY = 0.1
_NEWTON_STEPS = 50


@dataclass(frozen=True)
class CompressionModel:
    """The two dictionaries and a linear model mapping ``_compression_features`` to the log-odds of good quality."""

    bad_dictionary: bytes
    good_dictionary: bytes
    weights: tuple[float, ...] = (0.0, 0.0, 0.0)
    intercept: float = 0.0


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 12_000,
    max_chunks: int = 4_000,
    dictionary_bytes: int = 110 << 10,
    seed: int = 0,
) -> CompressionModel:
    """Train on the documents whose ``quality`` in ``labels`` is 1 (good) or 0 (bad).

    Up to ``max_examples`` labelled ids are sampled by a seeded hash. Half are used to train the dictionaries, each
    on at most ``max_chunks`` chunks of 1,024 characters sampled from throughout the texts. The other half is held
    out to calibrate the score on full texts that the dictionaries have not seen.

    Null ids, other label values and ids with conflicting labels are ignored. Duplicate ids count once, using the
    minimum text. With no training examples, every text scores 0.5.
    """
    sample_hash = F.xxhash64("doc_id", F.lit(seed))
    quality = F.col("quality").cast("int")
    mean_labels = (
        labels.filter(F.isnotnull("doc_id") & quality.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg(quality).alias("good"))
    )
    sampled_labels = (
        mean_labels.filter("good IN (0, 1)")
        .orderBy(sample_hash, "doc_id")
        .limit(max_examples)
    )
    texts = docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")

    with staged(
        texts.groupBy("doc_id", "good").agg(F.min("text").alias("text"))
    ) as examples:
        is_train = F.pmod(sample_hash, 2) == 0
        bad, good = (
            examples.filter(is_train & (F.col("good") == label)) for label in (0, 1)
        )
        chunks_by_class = run_concurrently(
            docs.sparkSession,
            lambda: _sample_chunks(bad, max_chunks, seed),
            lambda: _sample_chunks(good, max_chunks, seed),
        )
        # Use the same size for both dictionaries to avoid bias towards the majority class.
        size = min(
            dictionary_bytes,
            max(
                min(sum(map(len, chunks)) for chunks in chunks_by_class) // 2,
                _CHUNK_CHARS,
            ),
        )
        model = CompressionModel(
            *(_train_dictionary(chunks, size) for chunks in chunks_by_class)
        )
        calibration_set = _with_compressed_sizes(examples.filter(~is_train), model)
        table = (
            calibration_set.select("doc_id", "good", *_compression_features())
            .toArrow()
            .sort_by("doc_id")
        )

    _, is_good, *features = (column.to_numpy() for column in table.columns)
    if not len(is_good):
        return model
    weights, intercept = _calibrate(np.column_stack(features), is_good)
    return replace(model, weights=tuple(weights.tolist()), intercept=float(intercept))


def score_quality(docs: DataFrame, model: CompressionModel) -> DataFrame:
    """Add the compressed sizes ``bad_bytes`` and ``good_bytes``, and ``score``, the probability of good quality.

    Each row is scored independently, using only its full ``text``. Null or empty text scores 0.
    """
    log_odds = sum(
        (
            weight * value
            for weight, value in zip(model.weights, _compression_features())
        ),
        F.lit(model.intercept),
    )
    score = F.when(text_or_empty() == "", 0.0).otherwise(1 / (1 + F.exp(-log_odds)))
    return _with_compressed_sizes(docs, model).withColumn("score", score)


def _compression_features() -> list[Column]:
    """Return the normalised difference in compressed size, the log compression ratio and the log text length."""
    bad = F.col("bad_bytes")
    good = F.col("good_bytes")
    length = F.octet_length(text_or_empty()) + 1.0
    return [(bad - good) / (bad + good), F.log(good / length), F.log(length)]


def _sample_chunks(examples: DataFrame, max_chunks: int, seed: int) -> list[bytes]:
    chunk_array = F.regexp_extract_all("text", F.lit(f"(?s).{{1,{_CHUNK_CHARS}}}"), 0)
    chunks = examples.select(
        "doc_id", F.posexplode(chunk_array).alias("place", "piece")
    )
    sampled = chunks.orderBy(
        F.xxhash64("doc_id", "place", F.lit(seed)), "doc_id", "place"
    ).limit(max_chunks)
    return [row.piece.encode() for row in sampled.collect()]


def _train_dictionary(chunks: list[bytes], size: int) -> bytes:
    """Train a Zstandard dictionary, falling back to the raw text if there is too little training data."""
    if (
        len(chunks) < _MIN_TRAINING_CHUNKS
        or sum(map(len, chunks)) < _MIN_TRAINING_BYTES
    ):
        return b"".join(chunks)[:size]
    return zstandard.train_dictionary(
        size, chunks, k=200, d=6, split_point=1.0, level=_COMPRESSION_LEVEL, dict_id=1
    ).as_bytes()


def _build_compressors(*dictionaries: bytes) -> list[zstandard.ZstdCompressor]:
    return [
        zstandard.ZstdCompressor(
            _COMPRESSION_LEVEL,
            zstandard.ZstdCompressionDict(dictionary),
            write_dict_id=False,
        )
        for dictionary in dictionaries
    ]


def _with_compressed_sizes(docs: DataFrame, model: CompressionModel) -> DataFrame:
    compressors = WorkerSingleton(
        docs.sparkSession,
        _build_compressors,
        model.bad_dictionary,
        model.good_dictionary,
    )

    def compute_compressed_sizes(texts: pa.Array) -> list[list[int]]:
        encoded = texts.cast(pa.binary()).to_pylist()
        return [
            [len(compressor.compress(text)) for text in encoded]
            for compressor in compressors.get()
        ]

    return apply_text_kernel(
        docs, compute_compressed_sizes, "bad_bytes long, good_bytes long"
    )


def _calibrate(features: np.ndarray, is_good: np.ndarray) -> tuple[np.ndarray, float]:
    """Fit Platt scaling. Smoothed targets keep the weights finite for single-class or perfectly separable data."""
    n_good, n_bad = is_good.sum(), (1 - is_good).sum()
    targets = np.where(is_good == 1, (n_good + 1) / (n_good + 2), 1 / (n_bad + 2))
    mean = features.mean(axis=0)
    std = np.maximum(features.std(axis=0), 1e-3)
    inputs = np.column_stack([(features - mean) / std, np.ones(len(targets))])

    def loss(weights: np.ndarray) -> float:
        log_odds = inputs @ weights
        return (
            np.logaddexp(0, log_odds) - targets * log_odds
        ).sum() + _RIDGE_PENALTY / 2 * weights @ weights

    weights = np.zeros(inputs.shape[1])
    for _ in range(_NEWTON_STEPS):
        probs = np.exp(-np.logaddexp(0, -inputs @ weights))
        hessian = (inputs.T * probs * (1 - probs)) @ inputs + _RIDGE_PENALTY * np.eye(
            len(weights)
        )
        step = np.linalg.solve(
            hessian, inputs.T @ (probs - targets) + _RIDGE_PENALTY * weights
        )
        if np.abs(step).max() < 1e-6:
            break
        while loss(weights - step) > loss(weights):
            step /= 2
        weights -= step
    coefficients = weights[:-1] / std
    return coefficients, weights[-1] - coefficients @ mean
