"""Exact token counts for every prefix of every text, computed by dynamic programming.

A sequence of pieces is a valid byte-pair encoding if and only if each adjacent pair is the encoding of its own
concatenation. So only one of the pieces ending at a position can follow the last piece of the preceding prefix,
and that piece gives ``count[end] = count[end - len(piece)] + 1``. Counts can decrease as a prefix grows, so
truncating an encoded text does not give the longest prefix within a token budget, whereas this table does.
"""

from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from loyalens.llm.arrays import (
    to_list_array,
    sizes_to_offsets,
    add_prefix,
    to_string_array,
    to_utf8_bytes,
)
from loyalens.llm.corpus import WorkerSingleton, apply_text_kernel

# SentencePiece's symbol for a space.
_SPACE_MARK = "▁"
# Index of the empty string among stems and pieces. Also the last piece of a prefix that ends in byte fallback.
_NOTHING = 0
_CACHE_SIZE = 1 << 18
# Larger slices benefit more from word deduplication.
_SLICE_BYTES = 3 << 20


def with_prefix_counts(docs: DataFrame, model: bytes) -> DataFrame:
    """Add ``prefix_tokens``, where element ``n`` is the token count of the first ``n`` characters.

    ``model`` is a serialised SentencePiece BPE model with byte fallback and no normalisation; any other kind
    raises ``ValueError``. A null or empty text gives ``[0]``. Each row is counted independently and in full.
    """
    counter = _create_worker_counter(docs, model)
    return apply_text_kernel(
        docs,
        lambda texts: [to_list_array(*counter.get().count(texts))],
        "prefix_tokens array<int>",
        _SLICE_BYTES,
    )


def longest_prefix_within(prefix_tokens: Column, budget: Column | int) -> Column:
    """Return the character length of the longest prefix within ``budget`` tokens, from ``with_prefix_counts`` output."""
    return F.array_max(
        F.transform(
            prefix_tokens,
            lambda num_tokens, length: F.when(num_tokens <= budget, length),
        )
    )


def with_token_counts(docs: DataFrame, model: bytes, budget: int) -> DataFrame:
    """Add ``n_tokens``, plus ``fit_chars`` and ``fit_tokens`` for the longest prefix within ``budget`` tokens.

    Uses the same table as ``with_prefix_counts``, but queries it in the worker to avoid transferring it. A null or
    empty text gives zeros. Each row is counted independently and in full, regardless of its other columns.
    """
    if budget < 0:
        raise ValueError("A budget cannot be negative.")
    counter = _create_worker_counter(docs, model)

    def count_tokens(texts: pa.Array) -> list[np.ndarray]:
        counts, offsets = counter.get().count(texts)
        ends = offsets[1:] - 1
        cutoffs = ends.copy()
        for row in np.flatnonzero(counts[ends] > budget):
            cutoffs[row] = (
                offsets[row]
                + np.flatnonzero(counts[offsets[row] : ends[row]] <= budget)[-1]
            )
        return [counts[ends], cutoffs - offsets[:-1], counts[cutoffs]]

    return apply_text_kernel(
        docs,
        count_tokens,
        "n_tokens long, fit_chars long, fit_tokens long",
        _SLICE_BYTES,
    )


def truncate_to_budget(docs: DataFrame, model: bytes, budget: int) -> DataFrame:
    """Apply ``with_token_counts`` and truncate each ``text`` to ``fit_chars``. A null text stays null."""
    return with_token_counts(docs, model, budget).withColumn(
        "text", F.left("text", F.col("fit_chars").cast("int"))
    )


def _create_worker_counter(docs: DataFrame, model: bytes) -> WorkerSingleton:
    PrefixCounter(model).check_model()
    return WorkerSingleton(docs.sparkSession, PrefixCounter, model)


def _map_distinct_pairs(
    func: Callable[[int], int], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Map ``func`` over pairs packed as ``left << 32 | right``, calling it once per distinct pair."""
    codes, pairs = pd.factorize(left.astype(np.int64) << 32 | right, size_hint=1 << 12)
    return np.fromiter(map(func, pairs.tolist()), np.int32, len(pairs)).take(codes)


class PrefixCounter:
    """Computes prefix token counts for a batch of texts.

    Pieces never cross a word boundary, so each distinct word is processed once, vectorised across words one
    character at a time. A stem is a prefix of a piece. Tracking the longest stem that ends at a position gives
    the pieces that end there, longest first.
    """

    # Below this many active words, plain loops are faster than vectorised operations.
    MIN_WORDS_PER_STEP = 48

    def __init__(self, model: bytes):
        self._model = model
        self._library = processor = SentencePieceProcessor(model_proto=model)
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
            processor.is_unused,
        )
        self._piece_ids = {
            processor.id_to_piece(piece_id).replace(_SPACE_MARK, " "): piece_id
            for piece_id in range(processor.vocab_size())
            if not any(is_special(piece_id) for is_special in special_checks)
        }
        self._stems = sorted(
            {piece[:end] for piece in self._piece_ids for end in range(len(piece) + 1)}
        )
        self._stem_numbers = {stem: index for index, stem in enumerate(self._stems)}
        self._lengths = np.array([len(stem) for stem in self._stems], np.int32)
        self._longest_piece = np.array(
            [self._ending(stem, self._piece_ids) for stem in self._stems], np.int32
        )
        self._shorter_piece = np.array(
            [self._ending(stem[1:], self._piece_ids) for stem in self._stems], np.int32
        )
        self._next_stem = lru_cache(_CACHE_SIZE)(self._find_next_stem)
        self._can_follow = lru_cache(_CACHE_SIZE)(self._test_neighbours)

    def check_model(self) -> None:
        """Raise ``ValueError`` if the recurrence does not hold for the model."""
        processor = SentencePieceProcessor(model_proto=self._model)
        sample = " Unsegmentable  ﬁne\nＡ\U0010fffd text, 12 "
        expected = [
            len(processor.encode(sample[:end])) for end in range(len(sample) + 1)
        ]
        if (
            not processor.is_byte(processor.piece_to_id("<0x00>"))
            or any(
                " " in piece.lstrip(" ") or "\n" in piece for piece in self._piece_ids
            )
            or not self._piece_ids.keys() >= set("".join(self._piece_ids))
            or self.count(pa.array([sample]))[0].tolist() != expected
        ):
            raise ValueError(
                "Prefix counts need a BPE model of word pieces, with byte fallback and no normalisation."
            )

    def count(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token counts for prefixes of 0, 1, ... characters, and the per-text offsets."""
        # The dummy space that SentencePiece prepends to a text occupies the slot of the empty prefix.
        texts = add_prefix(pc.replace_substring(texts, _SPACE_MARK, " "), " ")
        data, byte_offsets = to_utf8_bytes(texts)
        is_word_start = np.append(data == ord(" "), True)
        is_word_start[1:] &= data != ord(" ")
        is_word_start[byte_offsets] = True
        words = to_string_array(data, np.flatnonzero(is_word_start)).dictionary_encode()

        deltas = self._count_steps(words.dictionary).take(words.indices)
        counts = to_utf8_bytes(deltas)[0].view(np.int8).astype(np.int32)
        offsets = sizes_to_offsets(pc.utf8_length(texts).to_numpy())
        counts[offsets[1:-1]] -= np.add.reduceat(counts, offsets[:-1], dtype=np.int32)[
            :-1
        ]
        np.cumsum(counts, dtype=np.int32, out=counts)
        counts[offsets[:-1]] = 0
        return counts, offsets

    def _count_steps(self, words: pa.Array) -> pa.Array:
        """Return each word's token count deltas, as one signed byte per character."""
        text = to_utf8_bytes(add_prefix(words, " "))[0].tobytes().decode()
        code_points = np.frombuffer(text.encode("utf-32-le"), np.int32)
        lengths = pc.utf8_length(words).to_numpy()
        word_offsets = sizes_to_offsets(lengths + 1)[:-1]
        last_piece, counts = np.zeros((2, len(code_points)), np.int32)

        positions = word_offsets + 1
        ends = word_offsets + lengths
        stems = np.zeros(len(words), np.int32)
        while len(positions) >= self.MIN_WORDS_PER_STEP:
            stems = _map_distinct_pairs(self._next_stem, stems, code_points[positions])
            self._extend_all(
                positions, self._longest_piece[stems], code_points, last_piece, counts
            )
            active = np.flatnonzero(positions < ends)
            positions = positions[active] + 1
            ends = ends[active]
            stems = stems[active]
        for start, end, stem in zip(positions.tolist(), ends.tolist(), stems.tolist()):
            self._extend_one(
                range(start, end + 1), stem, code_points, last_piece, counts
            )

        deltas = np.delete(
            np.diff(counts, prepend=counts[:1]).astype(np.int8), word_offsets
        )
        return to_string_array(deltas, sizes_to_offsets(lengths)).view(pa.binary())

    def _extend_all(self, positions, pieces, code_points, last_piece, counts) -> None:
        """Fill the table at ``positions``, trying successively shorter ``pieces`` until one can follow its prefix."""
        fallback_positions = positions[pieces == _NOTHING]
        counts[fallback_positions] = counts[fallback_positions - 1] + np.searchsorted(
            [0, 0x80, 0x800, 0x10000], code_points[fallback_positions], "right"
        )
        while (unresolved := np.flatnonzero(pieces)).size:
            positions = positions[unresolved]
            pieces = pieces[unresolved]
            prefix_ends = positions - self._lengths[pieces]
            last_piece[positions], counts[positions] = pieces, counts[prefix_ends] + 1
            is_valid = _map_distinct_pairs(
                self._can_follow, last_piece[prefix_ends], pieces
            )
            pieces = np.where(is_valid, _NOTHING, self._shorter_piece[pieces])

    def _extend_one(
        self, positions: range, stem: int, code_points, last_piece, counts
    ) -> None:
        """Apply the recurrence to the remaining positions of a single long word."""
        for pos in positions:
            stem = self._next_stem(stem << 32 | code_points.item(pos))
            piece = self._longest_piece.item(stem)
            while piece and not self._can_follow(
                last_piece.item(pos - len(self._stems[piece])) << 32 | piece
            ):
                piece = self._shorter_piece.item(piece)
            if piece == _NOTHING:
                counts[pos] = counts[pos - 1] + len(chr(code_points[pos]).encode())
            else:
                last_piece[pos], counts[pos] = (
                    piece,
                    counts[pos - len(self._stems[piece])] + 1,
                )

    def _ending(self, text: str, vocab: dict) -> int:
        """Return the stem index of the longest suffix of ``text`` that is in ``vocab``."""
        while text and text not in vocab:
            text = text[1:]
        return self._stem_numbers[text]

    def _find_next_stem(self, pair: int) -> int:
        stem, code_point = divmod(pair, 1 << 32)
        return self._ending(self._stems[stem] + chr(code_point), self._stem_numbers)

    def _test_neighbours(self, pair: int) -> bool:
        pieces = [
            self._stems[stem] for stem in divmod(pair, 1 << 32) if stem != _NOTHING
        ]
        # A newline never merges, so it separates the pair from the dummy space that SentencePiece prepends.
        return self._library.encode("\n" + "".join(pieces))[2:] == [
            self._piece_ids[piece] for piece in pieces
        ]
