"""Corpus-wide removal of repeated text spans using fixed-block anchors.

Each text is split into non-overlapping blocks of half a window, which form the index. Every window contains a full
block, so when a window repeats, some rolling block-length probe in the duplicate matches a block of the first
occurrence. The matching probes and the blocks they match are the anchors.

Anchors are then extended in both directions. Pairwise extension would be quadratic in the number of copies of a
common span, so each anchor is expanded to the windows that contain it, identical windows are grouped, and all but
the first in each group are marked as duplicates. Overlapping duplicates are merged into maximal spans. Text without
an anchor is never compared.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import replace
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loyalens.llm.arrays import (
    Words,
    to_list_array,
    sizes_to_offsets,
    concat_ranges,
    run_start_mask,
    splitmix64,
    hash_spans,
    slice_text_batches,
)
from loyalens.llm.corpus import (
    prepare_for_arrow,
    deduplicate_by_id,
    count_text_bytes,
    text_or_empty,
)
from loyalens.llm.packed import PACKET_SCHEMA, RecordRouter, apply_to_groups
from loyalens.llm.shuffles import materialise
from loyalens.runtime import scratch_folder

_POSITIONS_SCHEMA = "doc_id long, starts array<int>"
_RESULT_SCHEMA = "doc_id long, n_words long, n_removed long, spans array<struct<start: long, end: long>>, text string"

_BYTES_PER_WORD = 6
# Probe key bits in addition to the group bits. A false positive only costs an extra anchor extension.
_PROBE_KEY_BITS = 32
# The last two fields of a record are the doc_id and a packed position: the word index, with these flags in the low bits.
_FLAG_BITS, _HAS_BLOCK, _DECIDED = 2, 1, 2


def remove_repeated_spans(
    docs: DataFrame,
    window: int = 20,
    group_records: int = 1 << 20,
    fan_out_bits: int = 11,
) -> DataFrame:
    """Remove every run of ``window`` words that also starts earlier in the same document or in a lower ``doc_id``.

    Returns ``doc_id``, ``n_words``, ``n_removed``, the maximal removed ``spans`` (0-based word indices, end
    exclusive), and ``text``, the remaining words joined by single spaces. Words are split on ASCII whitespace and
    compared without normalisation, using 128-bit window fingerprints. All windows are evaluated on the original input.

    A null text has no words. Rows are deduplicated by id, keeping the minimum text. Rows with a null id are excluded
    from the comparison and have no words removed. Other columns are ignored.

    ``group_records`` and ``fan_out_bits`` size the shuffles, and do not affect the result.
    """
    if window < 1:
        raise ValueError("A window has at least one word.")
    docs = deduplicate_by_id(docs.select("doc_id", "text")).select(
        F.col("doc_id").cast("long"), text_or_empty()
    )
    docs_with_id = docs.where("doc_id IS NOT NULL")
    num_groups = max(
        count_text_bytes(docs_with_id) / _BYTES_PER_WORD / group_records,
        docs.sparkSession.sparkContext.defaultParallelism,
    )
    group_bits = math.ceil(math.log2(num_groups))

    with scratch_folder(docs.sparkSession, "anchors") as folder:
        routing = RecordRouter(
            fields=3, hash_fields=1, bits=group_bits, fan_out_bits=fan_out_bits
        )
        # The emitted records depend on batch contents, so a retried task must produce the same batches.
        sorted_docs = prepare_for_arrow(docs_with_id).sortWithinPartitions("doc_id")
        probes = sorted_docs.mapInArrow(
            partial(_emit_probe_records, window=window, routing=routing), PACKET_SCHEMA
        )
        anchors = materialise(_select_positions(probes, routing, _is_anchor), folder)

        routing = RecordRouter(
            fields=4, hash_fields=2, bits=group_bits, fan_out_bits=fan_out_bits
        )
        extend_anchors = partial(_extend_anchors, window=window, routing=routing)
        windows = docs_with_id.join(anchors.hint("merge"), "doc_id").mapInArrow(
            extend_anchors, PACKET_SCHEMA
        )
        duplicates = materialise(
            _select_positions(windows, routing, _is_duplicate_window)
        )
    return docs.join(duplicates.hint("merge"), "doc_id", "left").mapInArrow(
        partial(_remove_windows, window=window), _RESULT_SCHEMA
    )


def _select_positions(
    packets: DataFrame,
    routing: RecordRouter,
    predicate: Callable[[np.ndarray], np.ndarray],
) -> DataFrame:
    """Return each document's ``starts`` for records that are already resolved or match the per-group ``predicate``."""
    doc_router = replace(routing, fields=3, hash_fields=0)

    def filter_and_reroute(records: np.ndarray, group_id: int) -> pa.Table:
        is_selected = records[-1] & _DECIDED != 0
        is_selected[~is_selected] = predicate(records.compress(~is_selected, axis=1))
        return doc_router.pack(
            _mark_resolved(records[-3:].compress(is_selected, axis=1), routing),
            group_id,
        )

    selected_packets = apply_to_groups(
        packets, routing, filter_and_reroute, PACKET_SCHEMA
    )
    return apply_to_groups(
        selected_packets,
        doc_router,
        lambda records, _: _to_positions_table(records),
        _POSITIONS_SCHEMA,
    )


def _build_records(
    keys: list[np.ndarray], positions: np.ndarray, words: Words, batch: pa.RecordBatch
) -> np.ndarray:
    rows = np.repeat(np.arange(len(batch)), words.counts)[positions]
    packed_positions = (positions - words.offsets[rows]) << _FLAG_BITS
    return np.array(
        [
            *(key.view(np.int64) for key in keys),
            batch["doc_id"].to_numpy()[rows],
            packed_positions,
        ]
    )


def _mark_resolved(records: np.ndarray, routing: RecordRouter) -> np.ndarray:
    """Flag records as resolved and rekey them by document, so a hot key receives only one record per batch."""
    records[:-2] = 0
    records[0] = splitmix64(records[-2].view(np.uint64)) % (1 << routing.bits)
    records[-1] |= _DECIDED
    return records


def _to_positions_table(records: np.ndarray) -> pa.Table:
    doc_ids, packed_positions = records[-2:, np.argsort(records[-2], kind="stable")]
    doc_offsets = np.flatnonzero(run_start_mask(doc_ids))
    starts = to_list_array(
        (packed_positions >> _FLAG_BITS).astype(np.int32),
        np.append(doc_offsets, len(doc_ids)),
    )
    return pa.table({"doc_id": doc_ids[doc_offsets], "starts": starts})


def _hash_first_doc_id(batch: pa.RecordBatch) -> int:
    return int(splitmix64(batch["doc_id"].to_numpy().view(np.uint64)[:1])[0])


def _emit_probe_records(
    batches: Iterator[pa.RecordBatch], window: int, routing: RecordRouter
) -> Iterator[pa.RecordBatch]:
    """Emit one probe per distinct block-length n-gram in each batch, flagged if it occurs at a block boundary."""
    block_size = _block_words(window)
    for batch in slice_text_batches(batches):
        words = Words.split(batch["text"])
        positions = concat_ranges(
            words.offsets[:-1], np.maximum(words.counts - block_size + 1, 0)
        )
        keys = hash_spans(words.hashes(), positions, block_size) >> max(
            64 - routing.bits - _PROBE_KEY_BITS, 0
        )
        records = _build_records([keys], positions, words, batch)

        codes, _ = pd.factorize(keys)
        probes = records.compress(run_start_mask(np.maximum.accumulate(codes)), axis=1)
        probes[-1, codes[(records[-1] >> _FLAG_BITS) % block_size == 0]] |= _HAS_BLOCK
        local_matches = _mark_resolved(
            records.compress(np.bincount(codes)[codes] > 1, axis=1), routing
        )
        yield from routing.pack(
            np.hstack([probes, local_matches]), _hash_first_doc_id(batch)
        ).to_batches()


def _is_anchor(records: np.ndarray) -> np.ndarray:
    """Return a mask of the anchors in a group. A block always matches itself, so anchors require a second match."""
    keys, _, packed_positions = records
    block_keys = pd.Index(keys[packed_positions & _HAS_BLOCK != 0]).unique()
    match_codes = block_keys.get_indexer(keys) + 1
    return (match_codes > 0) & (np.bincount(match_codes)[match_codes] > 1)


def _extend_anchors(
    batches: Iterator[pa.RecordBatch], window: int, routing: RecordRouter
) -> Iterator[pa.RecordBatch]:
    """Emit a record for each window that contains an anchor."""
    for batch in slice_text_batches(batches):
        words = Words.split(batch["text"])
        rows, anchor_starts = _flatten_starts(batch)
        firsts = np.maximum(anchor_starts - (window - _block_words(window)), 0)
        stops = np.maximum(
            np.minimum(anchor_starts, words.counts[rows] - window) + 1, firsts
        )
        positions = np.flatnonzero(_coverage_mask(words, rows, firsts, stops))
        hashes = words.hashes()
        fingerprints = [
            hash_spans(word_hashes, positions, window)
            for word_hashes in (hashes, splitmix64(hashes))
        ]
        records = _build_records(fingerprints, positions, words, batch)
        is_duplicate = _is_duplicate_window(records)
        firsts = records.compress(~is_duplicate, axis=1)
        duplicates = _mark_resolved(records.compress(is_duplicate, axis=1), routing)
        yield from routing.pack(
            np.hstack([firsts, duplicates]), _hash_first_doc_id(batch)
        ).to_batches()


def _is_duplicate_window(records: np.ndarray) -> np.ndarray:
    """Return a mask of the windows that duplicate an earlier window."""
    fingerprints = pa.py_buffer(records[:2].T.tobytes())
    encoded = pa.Array.from_buffers(
        pa.binary(16), records.shape[1], [None, fingerprints]
    ).dictionary_encode()
    codes = encoded.indices.to_numpy()
    is_duplicate = np.zeros(len(encoded), bool)
    for field in records[2:]:
        group_min = np.full(len(encoded.dictionary), np.iinfo(np.int64).max)
        np.minimum.at(group_min, codes[~is_duplicate], field[~is_duplicate])
        is_duplicate |= field > group_min[codes]
    return is_duplicate


def _remove_windows(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        words = Words.split(batch["text"])
        rows, starts = _flatten_starts(batch)
        is_removed = _coverage_mask(words, rows, starts, starts + window)
        retained_offsets = sizes_to_offsets(~is_removed)[words.offsets]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": words.counts,
                "n_removed": words.counts - np.diff(retained_offsets),
                "spans": _build_removed_spans(words, is_removed),
                "text": pc.binary_join(
                    to_list_array(words.values.filter(~is_removed), retained_offsets),
                    " ",
                ),
            }
        )


def _build_removed_spans(words: Words, is_removed: np.ndarray) -> pa.Array:
    positions = np.flatnonzero(is_removed)
    rows = np.searchsorted(words.offsets, positions, "right") - 1
    run_starts = np.flatnonzero(
        run_start_mask(positions - np.arange(len(positions)), rows)
    )
    starts = positions[run_starts] - words.offsets[rows[run_starts]]
    spans = pa.StructArray.from_arrays(
        [starts, starts + np.diff(run_starts, append=len(positions))], ["start", "end"]
    )
    return to_list_array(spans, np.searchsorted(positions[run_starts], words.offsets))


def _block_words(window: int) -> int:
    """Return the largest block size for which every window contains a full block."""
    return (window + 1) // 2


def _flatten_starts(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    return (
        pc.list_parent_indices(batch["starts"]).to_numpy(),
        pc.list_flatten(batch["starts"]).to_numpy(),
    )


def _coverage_mask(
    words: Words, rows: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Return a mask of the words covered by any of the given per-document ranges."""
    size = len(words.values) + 1
    start_counts, stop_counts = (
        np.bincount(words.offsets[rows] + bounds, minlength=size)
        for bounds in (starts, stops)
    )
    return np.cumsum(start_counts - stop_counts)[:-1] > 0
