"""Language identification using prediction by partial matching, or PPM (Cleary and Witten, 1984; Moffat, 1990).

Each language has a byte-level context tree. A byte is encoded in the longest context in which it was observed, after
escaping from each longer one, using escape method C with exclusion. Counts are frozen after training, so a text's
code length does not depend on its batch. The predicted language is the one with the shortest code length.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loyalens.llm.arrays import (
    add_prefix,
    concat_ranges,
    slice_text_batches,
    to_utf8_bytes,
)
from loyalens.llm.corpus import (
    WorkerSingleton,
    prepare_for_arrow,
    temp_column_name,
    text_or_empty,
    apply_text_kernel,
)
from loyalens.runtime import collect_bounded, staged

UNDETERMINED = "und"

_MAX_ORDER = 6
_COUNTING_SLICE_BYTES = 3 << 20
_SCORING_SLICE_BYTES = 2 << 20
_MAX_BUFFERED_COUNTS = 1 << 20


@dataclass(frozen=True)
class LanguageModel:
    """Sorted n-grams and their counts for each language.

    An n-gram is a byte preceded by up to ``order`` context bytes, packed into a big-endian integer with a leading 1.
    """

    order: int
    counts: dict[str, tuple[np.ndarray, np.ndarray]]


def count_ngrams(labelled: DataFrame, order: int = 3) -> DataFrame:
    """Return the count ``n`` per ``lang`` and ``gram``, skipping null ``lang``. Input rows are not deduplicated."""
    if not 0 <= order <= _MAX_ORDER:
        raise ValueError(f"The order must be between 0 and {_MAX_ORDER}.")
    texts = (
        prepare_for_arrow(labelled)
        .where("lang IS NOT NULL")
        .select(F.col("lang").cast("string"), text_or_empty())
    )
    partial_counts = texts.mapInArrow(
        partial(_count_longest_ngrams, order=order), "lang string, gram long, n long"
    )
    longest_ngrams = partial_counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    suffixes = [
        F.col("gram") % 256**length + 256**length for length in range(1, order + 2)
    ]
    all_ngrams = longest_ngrams.select(
        "lang", F.explode(F.array(*suffixes)).alias("gram"), "n"
    )
    return all_ngrams.groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def train_language_model(
    labelled: DataFrame,
    order: int = 3,
    max_grams: int = 4_000_000,
    max_languages: int = 2_000,
) -> LanguageModel:
    """Train on rows that have both ``text`` and ``lang``. Raise if there are more than ``max_languages`` languages.

    ``max_grams`` limits the size of the model, which is broadcast. A language that exceeds its equal share of the
    limit has its rarest branches pruned, and the affected bytes back off to a shorter context.
    """
    with staged(count_ngrams(labelled, order)) as ngrams:
        ngrams = ngrams.withColumn("magnitude", F.length(F.bin("n")))
        histogram = ngrams.groupBy("lang", "magnitude").count()
        by_lang = histogram.groupBy("lang").agg(
            F.map_from_entries(F.collect_list(F.struct("magnitude", "count")))
        )
        languages = collect_bounded(by_lang, max_languages, "languages")

        langs_by_cutoff = defaultdict(list)
        for language, bin_counts in languages:
            langs_by_cutoff[
                _find_pruning_magnitude(
                    Counter(bin_counts), max_grams // len(languages)
                )
            ].append(language)
        for magnitude, langs in langs_by_cutoff.items():
            ngrams = ngrams.where(
                ~F.col("lang").isin(langs) | (F.col("magnitude") > magnitude)
            )
        retained = ngrams.select("lang", "gram", "n").toArrow().sort_by("gram")

    parts = {
        lang: retained.filter(pc.equal(retained["lang"], lang))
        for lang in sorted(row.lang for row in languages)
    }
    return LanguageModel(
        order,
        {
            lang: (part["gram"].to_numpy(), part["n"].to_numpy())
            for lang, part in parts.items()
        },
    )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the prediction ``lang_pred``, its posterior ``score`` under a uniform prior, and ``bits_per_byte``.

    Each row is scored independently, using only its full ``text``. Ties are broken by language name.
    Returns ``und``, 0 and null if the text is null or has no letters, or if the model has no languages.
    """
    scorer = WorkerSingleton(
        docs.sparkSession, LanguageScorer, model.order, model.counts
    )
    output_ddl = "lang_pred string, score double, bits_per_byte double"
    return apply_text_kernel(
        docs,
        lambda texts: scorer.get().identify(texts),
        output_ddl,
        _SCORING_SLICE_BYTES,
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: list[str] | None = None,
    min_score: float = 0.65,
    max_bits_per_byte: float = 8.0,
) -> DataFrame:
    """Return the input rows, unchanged, whose predicted language is in ``languages`` (default: all in the model).

    Some language always scores highest, so texts above ``max_bits_per_byte`` are also dropped.
    The default drops texts that no language model can compress, such as those in an unknown script.
    """
    row_col = temp_column_name()
    scored = identify_language(docs.withColumn(row_col, F.struct("*")), model)
    is_target_language = F.col("lang_pred").isin(
        list(model.counts) if languages is None else languages
    )
    is_confident = (F.col("score") >= min_score) & (
        F.col("bits_per_byte") <= max_bits_per_byte
    )
    return scored.where(is_target_language & is_confident).select(f"{row_col}.*")


def _find_pruning_magnitude(histogram: Counter, max_size: int) -> int:
    """Return the smallest count magnitude (bit length) with at most ``max_size`` n-grams above it.

    An n-gram is never more frequent than its suffixes, so pruning by count preserves the tree structure.
    """
    magnitude = 0
    while histogram.total() > max_size:
        del histogram[magnitude := min(histogram)]
    return magnitude


def _extract_longest_ngrams(
    texts: pa.Array, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the highest-order n-gram ending at each byte, without the leading 1, and the offset of each text.

    Texts are left-padded with newlines to provide the initial context.
    """
    data, offsets = to_utf8_bytes(add_prefix(texts, "\n" * order))
    ngrams = data.astype(np.uint32 if order <= 3 else np.int64)
    for _ in range(order):
        ngrams[1:] = ngrams[:-1] << 8 | data[1:]
    padding = concat_ranges(offsets[:-1], np.full(len(texts), order))
    return np.delete(ngrams, padding), offsets - order * np.arange(len(offsets))


def _count_longest_ngrams(
    batches: Iterator[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    def merge_counts(tables: list[pa.Table]) -> list[pa.RecordBatch]:
        totals = (
            pa.concat_tables(tables)
            .group_by(["lang", "gram"], use_threads=False)
            .aggregate([("n", "sum")])
        )
        return totals.rename_columns({"n_sum": "n"}).to_batches()

    buffer = []
    for batch in slice_text_batches(batches, _COUNTING_SLICE_BYTES):
        for language in batch["lang"].unique():
            ngrams, _ = _extract_longest_ngrams(
                batch["text"].filter(pc.equal(batch["lang"], language)), order
            )
            ngrams, counts = np.unique(ngrams, return_counts=True)
            columns = {
                "lang": pa.repeat(language, len(ngrams)),
                "gram": ngrams.astype(np.int64),
                "n": counts,
            }
            buffer.append(pa.table(columns))
        if sum(map(len, buffer)) > _MAX_BUFFERED_COUNTS:
            yield from merge_counts(buffer)
            buffer = []
    if buffer:
        yield from merge_counts(buffer)


def _drop_oldest_byte(ngrams: np.ndarray) -> np.ndarray:
    length_markers = 256 ** np.arange(_MAX_ORDER + 2)
    suffix_marker = length_markers[np.searchsorted(length_markers, ngrams, "right") - 2]
    return ngrams % suffix_marker + suffix_marker


def _look_up(
    keys: np.ndarray, values: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Look up ``queries`` in the sorted ``keys``. Return a membership mask and the values, with 0 for missing keys."""
    if not len(keys):
        return np.zeros(len(queries), bool), np.zeros(len(queries))
    indices = np.searchsorted(keys[:-1], queries)
    found = keys[indices] == queries
    return found, values[indices] * found


class ContextTree:
    """PPM context tree for one language, with code lengths for each context's observed bytes and escape symbol."""

    def __init__(self, order: int, ngrams: np.ndarray, counts: np.ndarray):
        self._order, self._grams = order, ngrams
        self._contexts, context_ids = np.unique(ngrams >> 8, return_inverse=True)
        distinct_counts = np.bincount(context_ids)
        totals = np.bincount(context_ids, counts) + distinct_counts
        self._byte_bits = np.log2(totals[context_ids] / counts)

        # An escape excludes the bytes seen in its context, freeing their probability mass in the next shorter context.
        backoff_probs = np.full(len(ngrams), 1 / 256)
        has_context = ngrams >> 8 > 1
        suffix_indices = np.searchsorted(ngrams, _drop_oldest_byte(ngrams[has_context]))
        backoff_probs[has_context] = (
            counts[suffix_indices] / totals[context_ids[suffix_indices]]
        )
        self._escape_bits = np.log2(
            totals / distinct_counts * (1 - np.bincount(context_ids, backoff_probs))
        )

    def bits(self, longest_ngrams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each n-gram's last byte."""
        bits = np.zeros(len(longest_ngrams))
        pending = np.arange(len(longest_ngrams))
        for length in range(self._order + 1, 0, -1):
            ngrams = longest_ngrams[pending] & (256**length - 1) | 256**length
            found, byte_bits = _look_up(self._grams, self._byte_bits, ngrams)
            bits[pending] += byte_bits
            pending = pending[~found]
            bits[pending] += _look_up(
                self._contexts, self._escape_bits, ngrams[~found] >> 8
            )[1]
        bits[pending] += 8
        return bits


class LanguageScorer:
    """Scores a batch of texts against every language, traversing each tree once per distinct n-gram."""

    def __init__(self, order: int, counts: dict[str, tuple[np.ndarray, np.ndarray]]):
        self._order = order
        self._names = np.array(list(counts), object)
        self._trees = [
            ContextTree(order, *lang_counts) for lang_counts in counts.values()
        ]

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return code lengths in bits, with one row per text and one column per language."""
        ngrams, offsets = _extract_longest_ngrams(texts, self._order)
        codes, unique_ngrams = pd.factorize(ngrams, size_hint=1 << 16)
        sort_indices = np.argsort(unique_ngrams)
        sorted_ngrams = unique_ngrams[sort_indices].astype(np.int64)
        ngram_bits = np.empty(len(unique_ngrams))
        non_empty_rows = np.flatnonzero(np.diff(offsets))
        bits = np.zeros((len(texts), len(self._trees)))
        for lang_index, tree in enumerate(self._trees):
            ngram_bits[sort_indices] = tree.bits(sorted_ngrams)
            bits[non_empty_rows, lang_index] = np.add.reduceat(
                ngram_bits.take(codes), offsets[non_empty_rows]
            )
        return bits

    def identify(self, texts: pa.Array) -> list:
        if not self._trees:
            return [
                [UNDETERMINED] * len(texts),
                np.zeros(len(texts)),
                [None] * len(texts),
            ]
        bits = self.code_lengths(texts)
        min_bits = bits.min(axis=1)
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        return [
            np.where(has_letter, self._names[bits.argmin(axis=1)], UNDETERMINED),
            has_letter / np.exp2(min_bits[:, None] - bits).sum(axis=1),
            pa.array(
                min_bits / np.maximum(pc.binary_length(texts).to_numpy(), 1),
                mask=~has_letter,
            ),
        ]
