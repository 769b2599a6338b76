"""Fuzzy detection of benchmark contamination in a corpus using q-gram filtering (Rasmussen et al., 2006).

By the q-gram lemma, a passage of ``m`` characters and a text within ``k`` edits of it share at least
``m + 1 - q (k + 1)`` q-grams, on at most ``k + 1`` adjacent diagonals. Shared q-grams are counted in overlapping
bands of diagonals, and only bands that reach this threshold are aligned. The filter has no false negatives.

The corpus is scanned, never indexed. The benchmark is indexed in bounded-size shards, with one corpus scan per shard.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loyalens.llm.arrays import (
    sizes_to_offsets,
    concat_ranges,
    run_start_mask,
    slice_text_batches,
)
from loyalens.llm.corpus import WorkerSingleton, prepare_for_arrow, text_or_empty
from loyalens.llm.shuffles import broadcast_if_small, materialise
from loyalens.runtime import new_workspace_path, staged

_MATCH_COLUMNS = "doc_id long, text_hash long, item_id long, item_start int, n_chars int, edits int, text_end long"

SHARD_CHARS = 4_000_000

_SLICE_BYTES = 1 << 19
# Minimum hash table size, as a power of two. Each index also has at least four slots per q-gram to limit collisions.
_MIN_SLOT_BITS = 22
_HITS_AT_ONCE = 1 << 20
_CHARS_AT_ONCE = 1 << 17
_REGIONS_AT_ONCE = 1 << 12


@dataclass(frozen=True)
class ContaminationRule:
    """Matching criteria for benchmark contamination.

    A text is contaminated if it has a substring within ``edit_rate`` edits per character of a benchmark passage.
    Both are case-folded and have their whitespace collapsed before comparison. An item of up to ``passage_chars``
    characters is a single passage. Longer items are split into passages of that length with 50% overlap, so any
    excerpt of 1.5 times that length is detected regardless of its offset. Items shorter than ``min_chars`` are
    ignored because they would match by chance. The lemma only gives a useful bound if a passage is allowed fewer
    edits than it has non-overlapping q-grams, so a higher edit rate requires a smaller ``q``.
    """

    edit_rate: float = 0.1
    q: int = 8
    passage_chars: int = 100
    min_chars: int = 30

    def __post_init__(self):
        if not (
            1 <= self.q <= min(8, self.min_chars)
            and 0 <= self.edit_rate < 1 / max(self.q, 3)
        ):
            raise ValueError(
                "q must be from 1 to 8 and at most min_chars, and the edit rate below 1/q and 1/3."
            )
        if self.passage_chars < max(self.min_chars, 2):
            raise ValueError("A passage cannot be shorter than min_chars.")

    def passages(self, item: str) -> list[tuple[int, str]]:
        """Split an item into ``(start, passage)`` pairs, with offsets relative to the normalised item."""
        item = normalise_text(item)
        last_start = max(len(item) - self.passage_chars, 0)
        starts = (
            [*range(0, last_start, self.passage_chars // 2), last_start]
            if len(item) >= self.min_chars
            else []
        )
        return [(start, item[start : start + self.passage_chars]) for start in starts]

    def edit_budget(self, length: int) -> int:
        return min(math.floor(self.edit_rate * length + 1e-9), length // self.q - 1)


def normalise_text(text: str) -> str:
    return " ".join(text.casefold().split())


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
    shard_chars: int = SHARD_CHARS,
) -> DataFrame:
    """Return one row per match between a row of ``docs`` and a passage of ``benchmark`` (``item_id``, ``text``).

    ``doc_id`` and ``text_hash`` identify the row. ``item_id``, ``item_start`` and ``n_chars`` identify the passage.
    ``edits`` is the minimum edit distance, and ``text_end`` is the end offset of the first such match in the
    normalised text. Null and empty texts never match, null IDs are preserved, and benchmark items are deduplicated.

    The benchmark is broadcast in shards of about ``shard_chars`` passage characters. Sharding does not affect the
    result. Each shard requires one corpus scan and up to 60 bytes per character in every Python worker.
    """
    spark = docs.sparkSession
    text_hash = F.xxhash64("text").alias("text_hash")
    texts = prepare_for_arrow(docs).select(
        F.col("doc_id").cast("long"), text_hash, text_or_empty()
    )
    items = benchmark.select(F.col("item_id").cast("long"), text_or_empty()).distinct()
    extracted = items.mapInArrow(
        partial(_extract_passages, rule=rule),
        "item_id long, item_start int, passage string",
    )
    path = new_workspace_path(spark, "leaks")
    with staged(extracted) as passages:
        num_shards = math.ceil(
            (passages.agg(F.sum(F.length("passage"))).first()[0] or 1) / shard_chars
        )
        for shard_id in range(num_shards):
            shard = passages.filter(
                F.pmod(F.xxhash64(*passages.columns), num_shards) == shard_id
            ).toArrow()
            index = WorkerSingleton(spark, partial(PassageIndex, rule=rule), shard)
            texts.mapInArrow(
                partial(_scan_batches, index=index), _MATCH_COLUMNS
            ).write.parquet(f"{path}/{shard_id}")
    return spark.read.schema(_MATCH_COLUMNS).parquet(
        *(f"{path}/{shard_id}" for shard_id in range(num_shards))
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
    shard_chars: int = SHARD_CHARS,
) -> DataFrame:
    """Drop rows flagged by ``find_contamination``. Each row is evaluated on its own text, even if IDs repeat."""
    flagged = materialise(
        find_contamination(docs, benchmark, rule, shard_chars)
        .select("doc_id", "text_hash")
        .distinct()
    )
    join_condition = docs["doc_id"].eqNullSafe(flagged["doc_id"]) & (
        F.xxhash64(docs["text"]) == flagged["text_hash"]
    )
    return docs.join(broadcast_if_small(flagged), join_condition, "left_anti")


def _extract_passages(
    batches: Iterator[pa.RecordBatch], rule: ContaminationRule
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        records = [
            (i, *passage)
            for i, item in enumerate(batch["text"].to_pylist())
            for passage in rule.passages(item)
        ]
        if records:
            rows, starts, passages = map(list, zip(*records))
            columns = [
                batch["item_id"].take(rows),
                pa.array(starts, pa.int32()),
                pa.array(passages),
            ]
            yield pa.record_batch(columns, ["item_id", "item_start", "passage"])


def _scan_batches(
    batches: Iterator[pa.RecordBatch], index: WorkerSingleton
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches, _SLICE_BYTES):
        rows, matches = index.get().find(batch["text"].to_pylist())
        if len(rows):
            yield pa.record_batch(
                {name: batch[name].take(rows) for name in ("doc_id", "text_hash")}
                | matches
            )


def _to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.int32)


def _hash_qgrams(code_points: np.ndarray, q: int, slot_bits: int) -> np.ndarray:
    """Hash the q-gram at each position. Collisions only add false positives, which alignment removes."""
    char_bytes = np.zeros(len(code_points) + 8, np.uint8)
    char_bytes[:-8] = code_points ^ (code_points >> 8)
    windows = np.ndarray(max(len(code_points) - q + 1, 0), "<u8", char_bytes, strides=1)
    slots = windows * np.uint64((0x9E3779B97F4A7C15 << 8 * (8 - q)) % 2**64)
    slots >>= 64 - slot_bits
    return slots.view(np.int64)


class PassageIndex:
    """Inverted index of q-gram positions for one shard of passages.

    Diagonals are grouped into bins at least as wide as the largest edit budget, and a band is two adjacent
    bins. A candidate region is encoded as ``bin * num_passages + passage_id``.
    """

    def __init__(self, shard: pa.Table, rule: ContaminationRule):
        passages = shard["passage"].to_pylist()
        self._shard = shard
        self._rule = rule
        self._size = max(len(passages), 1)
        self._lengths = np.array([len(passage) for passage in passages], np.int64)
        self._budgets = np.array(
            [rule.edit_budget(len(passage)) for passage in passages], np.int64
        )
        self._least_hits = self._lengths + 1 - rule.q * (self._budgets + 1)
        self._bin_bits = int(self._budgets.max(initial=1)).bit_length()
        padded = _to_code_points(
            "".join(passage.ljust(rule.passage_chars) for passage in passages)
        )
        self._characters = padded.reshape(-1, rule.passage_chars)

        offsets = concat_ranges(
            np.arange(len(passages)) * rule.passage_chars, self._lengths - rule.q + 1
        )
        self._slot_bits = max(len(offsets).bit_length() + 2, _MIN_SLOT_BITS)
        slots = _hash_qgrams(padded, rule.q, self._slot_bits)[offsets]
        self._passage_of, self._place_of = np.divmod(
            offsets[np.argsort(slots)].astype(np.int32), rule.passage_chars
        )
        used_slots, counts = np.unique(slots, return_counts=True)
        sizes = np.zeros((1 << self._slot_bits) + 1, np.int32)
        sizes[used_slots + 1] = counts
        self._is_used = sizes[1:] > 0
        self._slot_offsets = np.cumsum(sizes, dtype=np.int32, out=sizes)

    def find(self, texts: list[str]) -> tuple[np.ndarray, dict[str, pa.Array]]:
        """Find the best match of each passage in each text. Return the text indices and the match columns."""
        # Normalised text has no newlines, and the separator exceeds every edit budget, so matches cannot span texts.
        separator = "\n" * (1 << self._bin_bits)
        texts = [separator + normalise_text(text) for text in texts]
        text_offsets = sizes_to_offsets(np.array([len(text) for text in texts]))
        code_points = _to_code_points("".join(texts) + separator)

        matches = np.zeros((4, 0), np.int64)
        for regions in self._regions(code_points):
            passages, edits, ends = self._align(code_points, regions)
            rows = (
                np.searchsorted(
                    text_offsets, ends - self._lengths[passages] // 2, "right"
                )
                - 1
            )
            matches = np.hstack(
                [
                    matches,
                    [rows, passages, edits, ends - text_offsets[rows] - len(separator)],
                ]
            )
            matches = matches[:, np.lexsort(matches[::-1])]
            matches = matches[:, run_start_mask(*matches[:2])]

        rows, passages, edits, ends = matches
        columns = {
            name: self._shard[name].take(passages).combine_chunks()
            for name in ("item_id", "item_start")
        }
        metrics = {
            "n_chars": pa.array(self._lengths[passages], pa.int32()),
            "edits": pa.array(edits, pa.int32()),
        }
        return rows, columns | metrics | {"text_end": pa.array(ends)}

    def _regions(self, code_points: np.ndarray) -> Iterator[np.ndarray]:
        """Yield bounded-size batches of candidate regions that meet the q-gram threshold."""
        buffer = np.zeros(0, np.int64)
        for start in range(0, len(code_points), _CHARS_AT_ONCE):
            for regions in self._filter(
                code_points, start, min(start + _CHARS_AT_ONCE, len(code_points))
            ):
                buffer = np.append(buffer, regions)
                while len(buffer) > _REGIONS_AT_ONCE:
                    yield buffer[:_REGIONS_AT_ONCE]
                    buffer = buffer[_REGIONS_AT_ONCE:]
        if len(buffer):
            yield buffer

    def _filter(
        self, code_points: np.ndarray, start: int, stop: int
    ) -> Iterator[np.ndarray]:
        """Yield candidate regions for matches starting in ``[start, stop)``, bisecting ranges with too many hits."""
        max_match_length = self._rule.passage_chars + (1 << self._bin_bits)
        slots = _hash_qgrams(
            code_points[start : stop + max_match_length], self._rule.q, self._slot_bits
        )
        positions = np.flatnonzero(self._is_used.take(slots))
        slots = slots[positions]
        slot_starts = self._slot_offsets.take(slots)
        sizes = self._slot_offsets.take(slots + 1) - slot_starts
        if sizes.sum() > _HITS_AT_ONCE and stop - start > max_match_length:
            yield from self._filter(code_points, start, (start + stop) // 2)
            yield from self._filter(code_points, (start + stop) // 2, stop)
            return

        for hit_positions, entries in self._hits(positions + start, slot_starts, sizes):
            diagonals = hit_positions - self._place_of.take(entries)
            # Key by passage, then bin, so the two bins of a band are adjacent after sorting.
            keys = (
                (self._passage_of.take(entries).astype(np.int64) << 32)
                + (diagonals >> self._bin_bits)
                + (1 << 31)
            )
            keys, hits = np.unique(keys, return_counts=True)
            hits[:-1] += hits[1:] * (np.diff(keys) == 1)
            keys = keys[hits >= self._least_hits.take(keys >> 32)]
            yield ((keys & 0xFFFFFFFF) - (1 << 31)) * self._size + (keys >> 32)

    def _hits(
        self, positions: np.ndarray, slot_starts: np.ndarray, sizes: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield parallel arrays pairing each text position with every index entry for its q-gram.

        A very frequent q-gram, such as one from a horizontal rule, produces too many hits even in a short
        range. In that case the passages are partitioned and hits are yielded one partition at a time.
        """
        num_parts = math.ceil(sizes.sum() / _HITS_AT_ONCE)
        if num_parts <= 1:
            yield np.repeat(positions, sizes), concat_ranges(slot_starts, sizes)
            return
        slot_starts, first_indices, inverse = np.unique(
            slot_starts, return_index=True, return_inverse=True
        )
        entries = concat_ranges(slot_starts, sizes[first_indices])
        offsets = sizes_to_offsets(sizes[first_indices])
        part_ids = self._passage_of.take(entries) % num_parts
        for part_id in np.unique(part_ids):
            in_part = part_ids == part_id
            part_offsets = sizes_to_offsets(in_part)[offsets]
            part_sizes = np.diff(part_offsets)[inverse]
            yield np.repeat(positions, part_sizes), entries[in_part][
                concat_ranges(part_offsets[inverse], part_sizes)
            ]

    def _align(
        self, code_points: np.ndarray, regions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Compute banded edit distances, vectorised over all regions.

        Return the passage indices, edit distances and end offsets of matches within the edit budget.
        """
        bins, passages = np.divmod(regions, self._size)
        # An alignment can extend left of the bin containing its first hits by up to its edit budget.
        margin = int(self._budgets.max())
        starts = (bins << self._bin_bits) - margin
        band_offsets = np.arange(margin + (2 << self._bin_bits), dtype=np.int32)
        costs = np.zeros((len(regions), len(band_offsets)), np.int32)
        matches = [np.zeros((3, 0), np.int64)]
        for row in range(self._rule.passage_chars):
            text_chars = code_points.take(
                (starts + row)[:, None] + band_offsets, mode="clip"
            )
            next_costs = costs + (text_chars != self._characters[passages, row, None])
            np.minimum(next_costs[:, :-1], costs[:, 1:] + 1, out=next_costs[:, :-1])
            costs = (
                np.minimum.accumulate(next_costs - band_offsets, axis=1) + band_offsets
            )

            edits = costs.min(axis=1)
            in_budget = edits <= self._budgets[passages]
            done = self._lengths[passages] == row + 1
            if (in_budget & done).any():
                matches.append(
                    np.array(
                        [passages, edits, starts + row + 1 + costs.argmin(axis=1)]
                    )[:, in_budget & done]
                )
            active = np.flatnonzero(in_budget & ~done)
            if not len(active):
                break
            passages = passages[active]
            starts = starts[active]
            costs = costs[active]
        return tuple(np.hstack(matches))
