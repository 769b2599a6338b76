"""Near-duplicate detection using SetSketch LSH banding, a likelihood filter and verification on full shingle sets.

Identical sets are deduplicated before any comparison. The first pass compares each member of an LSH bucket only
with the bucket's pivot document, which connects most groups in linear time. The second pass compares pairs that
share a bucket but are still in different components. Both passes work on bounded-size tiles and return only edges
that merge components, so bucket sizes are not capped and no task enumerates all pairs in a group.

A common passage can put many otherwise unrelated documents into one bucket. Before either pass, these oversized
buckets are pruned of documents that have too many unique shingles to be a near duplicate of any other member.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loyalens.llm.arrays import (
    Words,
    to_list_array,
    sizes_to_offsets,
    concat_ranges,
    run_start_mask,
    hash_spans,
    to_utf8_bytes,
)
from loyalens.llm.components import connected_components
from loyalens.llm.corpus import deduplicate_by_id, text_or_empty, apply_text_kernel
from loyalens.llm.setsketch import (
    REGISTER_TYPE,
    REGISTERS,
    JointLikelihood,
    choose_band_width,
    sketch_sets,
)
from loyalens.llm.shuffles import (
    broadcast_if_small,
    join_group_aggregates,
    salt_bitmask,
    materialise,
    with_group_aggregates,
)
from loyalens.runtime import scratch_folder, get_shuffle_partitions

# Minimum document weight in shingles, so that the number of documents per tile is also bounded.
_MIN_WEIGHT = 1_000
_SKETCH_SLICE_BYTES = 1 << 18


@dataclass(frozen=True)
class NearDuplicateRule:
    """Documents match if the Jaccard similarity of their word shingle sets is at least ``threshold``.

    Text is split on ASCII whitespace, with A to Z lowercased. A text with fewer than ``shingle_words`` words is a
    single shingle. There are no false positives. A pair exactly at the threshold is missed with a probability of
    about ``miss_probability``, and more similar pairs far less often. ``tile_shingles`` is the size of each side of
    a tile, and buckets with more than ``crowd_size`` documents are treated as oversized. These two settings only
    affect how the work is partitioned.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    miss_probability: float = 1e-6
    tile_shingles: int = 400_000
    crowd_size: int = 4_000

    def is_reached(self, intersection, union):
        """Check ``intersection / union >= threshold`` in exact integer arithmetic. Accepts arrays or columns."""
        threshold = Fraction(self.threshold).limit_denominator(1_000_000)
        return intersection * threshold.denominator >= union * threshold.numerator


def find_near_duplicate_groups(
    docs: DataFrame, rule: NearDuplicateRule = NearDuplicateRule()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each document.

    ``component_id`` is the minimum id in the connected component, and ``kept`` marks the document with that id.
    Null or blank text has no shingles and no matches. Rows are deduplicated by id, keeping the minimum text. Rows
    with a null id are not compared and are kept with a null component.
    """
    return _compute_groups(deduplicate_by_id(docs.select("doc_id", "text")), rule)


def drop_near_duplicates(
    docs: DataFrame, rule: NearDuplicateRule = NearDuplicateRule()
) -> DataFrame:
    """Return one unchanged row per group: the one that ``find_near_duplicate_groups`` marks as kept."""
    docs = deduplicate_by_id(docs)
    duplicate_ids = (
        _compute_groups(docs.select("doc_id", "text"), rule)
        .where("NOT kept")
        .select("doc_id")
    )
    return docs.join(
        broadcast_if_small(duplicate_ids),
        docs["doc_id"] == duplicate_ids["doc_id"],
        "left_anti",
    )


def compute_shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit shingle hashes of each text."""
    words = Words.split(pc.ascii_lower(texts))
    lengths = np.minimum(words.counts, shingle_words)
    sizes = np.where(lengths > 0, words.counts - lengths + 1, 0)
    hashes = hash_spans(
        words.hashes(),
        concat_ranges(words.offsets[:-1], sizes),
        np.repeat(lengths, sizes),
    )
    sorted_hashes = map(np.sort, np.split(hashes, sizes_to_offsets(sizes)[1:-1]))
    return [doc_hashes[run_start_mask(doc_hashes)] for doc_hashes in sorted_hashes]


def sketch_documents(docs: DataFrame, shingle_words: int = 5) -> DataFrame:
    """Add ``n_shingles``, a 128-bit ``set_digest`` and the SetSketch ``registers`` of each text's shingle set."""

    def sketch_batch(texts: pa.Array) -> list:
        sets = compute_shingle_sets(texts, shingle_words)
        sizes = np.array([len(hashes) for hashes in sets])
        registers = sketch_sets(np.concatenate(sets), sizes)
        return [
            sizes,
            [xxhash.xxh3_128_digest(hashes) for hashes in sets],
            [row.tobytes() for row in registers],
        ]

    return apply_text_kernel(
        docs,
        sketch_batch,
        "n_shingles long, set_digest binary, registers binary",
        _SKETCH_SLICE_BYTES,
    )


def _compute_groups(docs: DataFrame, rule: NearDuplicateRule) -> DataFrame:
    docs = docs.select(F.col("doc_id").cast("long"), text_or_empty())
    with scratch_folder(docs.sparkSession, "near-duplicates") as folder:
        sketches = materialise(
            sketch_documents(docs, rule.shingle_words).drop("text"),
            f"{folder}/sketches",
        )
        comparable = sketches.where("doc_id IS NOT NULL AND n_shingles > 0")
        exact_duplicates = _filter_shared_keys(
            comparable.select("set_digest", "doc_id"), "set_digest"
        ).where("doc_id > first_id")
        exact_duplicates = materialise(
            exact_duplicates.select("doc_id", "first_id"), f"{folder}/copies"
        )
        distinct = comparable.join(
            broadcast_if_small(exact_duplicates), "doc_id", "left_anti"
        )

        members = materialise(
            _filter_shared_keys(_assign_lsh_buckets(distinct, rule), "bucket"),
            f"{folder}/buckets",
        )
        candidate_ids = broadcast_if_small(
            materialise(members.select("doc_id").distinct(), f"{folder}/wanted")
        )
        texts = docs.join(candidate_ids, "doc_id", "left_semi").hint("merge")
        candidates = (
            sketches.drop("set_digest")
            .join(candidate_ids, "doc_id", "left_semi")
            .join(texts, "doc_id")
        )
        candidates = materialise(candidates, f"{folder}/candidates")
        oversized_buckets = members.where(F.col("size") > rule.crowd_size)
        if not oversized_buckets.isEmpty():
            pruned = materialise(
                _prune_bucket_members(oversized_buckets, candidates, rule),
                f"{folder}/crowds",
            )
            members = members.where(F.col("size") <= rule.crowd_size).unionByName(
                pruned
            )

        edges = _find_verified_edges(
            _plan_pivot_comparisons(members, candidates), candidates, rule
        )
        partial_components = connected_components(edges, f"{folder}/first-pass")
        edges = _find_verified_edges(
            _plan_cross_component_comparisons(members, partial_components, candidates),
            candidates,
            rule,
        )
        components = connected_components(
            edges.union(partial_components).union(exact_duplicates),
            f"{folder}/second-pass",
        )

        grouped = sketches.join(components, "doc_id", "left").select(
            "doc_id",
            "n_shingles",
            F.coalesce("component_id", "doc_id").alias("component_id"),
            F.isnull("component_id").alias("kept"),
        )
        return materialise(grouped)


def _assign_lsh_buckets(sketches: DataFrame, rule: NearDuplicateRule) -> DataFrame:
    width = choose_band_width(rule.threshold, rule.miss_probability)
    band_bytes = width * REGISTER_TYPE.itemsize
    keys = [
        F.xxhash64(
            F.lit(band), F.substring("registers", 1 + band * band_bytes, band_bytes)
        )
        for band in range(REGISTERS // width)
    ]
    return sketches.select(F.explode(F.array(*keys)).alias("bucket"), "doc_id")


def _filter_shared_keys(df: DataFrame, key: str) -> DataFrame:
    """Keep rows whose ``key`` occurs more than once, adding the group's ``size`` and minimum id (``first_id``)."""
    return with_group_aggregates(
        df, key, "doc_id", size=F.count("*"), first_id=F.min("doc_id")
    ).where("size > 1")


def _prune_bucket_members(
    members: DataFrame, candidates: DataFrame, rule: NearDuplicateRule
) -> DataFrame:
    """Keep members with enough shared shingles to match. The one with the fewest unique shingles becomes the pivot."""

    def list_shingles(texts: pa.Array) -> list[pa.Array]:
        sets = compute_shingle_sets(texts, rule.shingle_words)
        return [
            to_list_array(
                np.concatenate(sets).view(np.int64),
                sizes_to_offsets(np.array([len(hashes) for hashes in sets])),
            )
        ]

    member_docs = candidates.join(
        members.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    with_shingles = apply_text_kernel(
        member_docs, list_shingles, "shingles array<long>"
    )
    shingles = with_shingles.select("doc_id", F.explode("shingles").alias("shingle"))
    doc_frequencies = shingles.groupBy("shingle").agg(
        F.count("*").alias("owners"), F.min("doc_id").alias("doc_id")
    )
    unique_counts = (
        doc_frequencies.where("owners = 1")
        .groupBy("doc_id")
        .agg(F.count("*").alias("own"))
    )
    shingle_counts = (
        member_docs.select("doc_id", "n_shingles")
        .join(unique_counts, "doc_id", "left")
        .fillna({"own": 0})
    )
    eligible = shingle_counts.where(
        rule.is_reached(F.col("n_shingles") - F.col("own"), F.col("n_shingles"))
    )

    retained = members.select("bucket", "doc_id").join(eligible.hint("merge"), "doc_id")
    pivot_id = F.min_by("doc_id", F.struct("own", "doc_id"))
    return with_group_aggregates(
        retained, "bucket", "doc_id", size=F.count("*"), first_id=pivot_id
    ).select(members.columns)


def _with_weights(members: DataFrame, candidates: DataFrame) -> DataFrame:
    weights = candidates.select(
        "doc_id", F.greatest("n_shingles", F.lit(_MIN_WEIGHT)).alias("weight")
    )
    return members.join(weights.hint("merge"), "doc_id")


def _plan_pivot_comparisons(members: DataFrame, candidates: DataFrame) -> DataFrame:
    """Build one comparison group (``meeting``) per pivot, in which the pivot probes all members of its buckets."""
    group_members = _with_weights(
        members.select(F.col("first_id").alias("meeting"), "doc_id"), candidates
    ).distinct()
    group_members = group_members.withColumns(
        {"component_id": F.col("doc_id"), "probes": F.col("doc_id") == F.col("meeting")}
    )
    return with_group_aggregates(
        group_members, "meeting", "doc_id", all_weight=F.sum("weight")
    ).withColumn("probing_weight", F.lit(1))


def _plan_cross_component_comparisons(
    members: DataFrame, components: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Build one comparison group (``meeting``) per bucket that spans multiple components.

    Documents outside the component with the largest weight probe all members of the group.
    """
    group_members = _with_weights(
        members.where("size > 2 AND doc_id != first_id"), candidates
    ).join(components, "doc_id", "left")
    group_members = group_members.select(
        F.col("bucket").alias("meeting"),
        "doc_id",
        "weight",
        F.coalesce("component_id", "doc_id").alias("component_id"),
    )
    component_stats = group_members.groupBy("meeting", "component_id").agg(
        F.sum("weight").alias("weight"), salt_bitmask("doc_id")
    )
    group_stats = component_stats.groupBy("meeting").agg(
        F.max(F.struct("weight", "component_id"))["component_id"].alias("heaviest"),
        F.sum("weight").alias("all_weight"),
        (F.sum("weight") - F.max("weight")).alias("probing_weight"),
        F.bit_or("salts").alias("salts"),
    )
    joined = join_group_aggregates(
        group_members, group_stats.where("probing_weight > 0"), "meeting", "doc_id"
    )
    return joined.withColumn("probes", F.col("component_id") != F.col("heaviest"))


def _find_verified_edges(
    group_members: DataFrame, candidates: DataFrame, rule: NearDuplicateRule
) -> DataFrame:
    """Return verified edges between components.

    Each comparison group is split into a grid of tiles, with probes hashed to rows and all members to columns.
    """

    def assign_blocks(weight_col: str) -> tuple[Column, Column]:
        n_blocks = F.ceil(F.col(weight_col) / rule.tile_shingles)
        return F.pmod(F.xxhash64("doc_id", F.lit(weight_col)), n_blocks), F.sequence(
            F.lit(0), n_blocks - 1
        )

    def make_tile(row: Column, column: Column) -> Column:
        return F.struct(row.alias("row"), column.alias("column"))

    (doc_row, rows), (doc_column, columns) = assign_blocks(
        "probing_weight"
    ), assign_blocks("all_weight")
    target_tiles = F.transform(rows, lambda row: make_tile(row, doc_column))
    probe_tiles = F.transform(columns, lambda column: make_tile(doc_row, column))
    tiles = F.when(F.col("probes"), F.array_union(target_tiles, probe_tiles)).otherwise(
        target_tiles
    )
    tile_members = group_members.join(candidates.hint("merge"), "doc_id").select(
        "*", F.inline(tiles)
    )
    tile_members = tile_members.select(
        *(
            "meeting",
            "row",
            "column",
            "component_id",
            "n_shingles",
            "registers",
            "text",
        ),
        (F.col("probes") & (F.col("row") == doc_row)).alias("is_probe"),
        (F.col("column") == doc_column).alias("is_target"),
    )
    # Tiles are compute-heavy for their size, so set the partition count to stop Spark coalescing small partitions.
    by_tile = tile_members.repartition(
        get_shuffle_partitions(group_members.sparkSession), "meeting", "row", "column"
    )
    return by_tile.groupBy("meeting", "row", "column").applyInArrow(
        lambda members: _ComparisonTile(members, rule).links(),
        "doc_id long, other_id long",
    )


class _ComparisonTile:
    """A bounded batch of documents in which each probe is compared with every target not yet in its component."""

    def __init__(self, members: pa.Table, rule: NearDuplicateRule):
        self._members, self._rule = members, rule
        self._sizes = members["n_shingles"].to_numpy()
        register_bytes, _ = to_utf8_bytes(members["registers"].combine_chunks())
        self._registers = register_bytes.view(REGISTER_TYPE).reshape(-1, REGISTERS)

    def links(self) -> pa.Table:
        """Return edges from each component merged in this tile to the minimum component id it is now connected to."""
        initial_labels = self._members["component_id"].to_numpy()
        labels = initial_labels.copy()
        is_target = self._members["is_target"].to_numpy()
        for probe in np.flatnonzero(self._members["is_probe"].to_numpy()):
            targets = np.flatnonzero(is_target & (labels != labels[probe]))
            for predicate in (self._plausible, self._confirmed):
                targets = (
                    targets[predicate(probe, targets)] if len(targets) else targets
                )
            if len(targets):
                labels_to_merge = labels[np.append(targets, probe)]
                labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
        return pa.table({"doc_id": initial_labels, "other_id": labels}).filter(
            initial_labels != labels
        )

    def _plausible(self, probe: int, targets: np.ndarray) -> np.ndarray:
        likelihood = JointLikelihood(
            self._registers[probe],
            self._sizes[probe],
            self._registers[targets],
            self._sizes[targets],
        )
        return likelihood.may_reach(self._rule.threshold, self._rule.miss_probability)

    @cached_property
    def _numbered_sets(self) -> tuple[list[np.ndarray], int]:
        """The full shingle sets encoded as zero-based ids local to the tile, and the number of distinct shingles."""
        sets = compute_shingle_sets(
            self._members["text"].combine_chunks(), self._rule.shingle_words
        )
        codes, shingles = pd.factorize(np.concatenate(sets))
        return np.split(codes, sizes_to_offsets(self._sizes)[1:-1]), len(shingles)

    def _confirmed(self, probe: int, targets: np.ndarray) -> np.ndarray:
        sets, n_shingles = self._numbered_sets
        in_probe = np.zeros(n_shingles, bool)
        in_probe[sets[probe]] = True
        hits = in_probe[np.concatenate([sets[target] for target in targets])]
        intersection = np.add.reduceat(
            hits, sizes_to_offsets(self._sizes[targets])[:-1], dtype=np.int64
        )
        return self._rule.is_reached(
            intersection, self._sizes[probe] + self._sizes[targets] - intersection
        )
