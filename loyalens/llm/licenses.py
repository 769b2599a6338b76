"""License detection using templates written in a word-level variant of SPDX markup.

Literal text is required. ``<<beginOptional>> ... <<endOptional>>`` blocks may be omitted as a whole and can be nested.
``<<var;name="...";match="...">>`` matches ``m`` to ``n`` arbitrary words if its pattern is ``.{m,n}``, and otherwise
one of its ``|``-separated alternatives. Each template is compiled into a word-level automaton.
"""

import re
from collections import defaultdict
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loyalens.llm.arrays import Words, to_list_array, run_start_mask
from loyalens.llm.corpus import apply_text_kernel
from loyalens.llm.license_templates import TEMPLATES

_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_MATCH_SCHEMA = (
    "struct<template: int, label: string, start: long, end: long, coverage: double>"
)

# Epsilon and wildcard transitions. Vocabulary IDs start at 0, and out-of-vocabulary words are -1.
_SKIP, _ANY = -2, -3


def scan_licenses(
    docs: DataFrame, templates: Sequence[tuple[str, str]] = TEMPLATES
) -> DataFrame:
    """Match ``(label, markup)`` templates and add ``n_words``, ``matches``, sorted ``labels`` and ``score``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with only A-Z lowercased. There is one match per
    ``template`` index and ``start``, so matches may overlap. Word offsets are zero-based and ``end`` is exclusive.
    ``coverage`` is the fraction of the template's literal words matched, including optional ones. ``score`` is the
    highest coverage, or 0 if nothing matches. Null and empty texts have no words or matches. Each row is scanned
    independently and in full.
    """
    scanner = LicenseScanner(templates)
    scanned = apply_text_kernel(
        docs, scanner.scan, f"n_words long, matches array<{_MATCH_SCHEMA}>"
    )
    score = F.coalesce(F.array_max("matches.coverage"), F.lit(0.0))
    return scanned.withColumns(
        {"labels": distinct_labels(F.col("matches")), "score": score}
    )


def distinct_labels(matches: Column) -> Column:
    return F.sort_array(F.array_distinct(matches["label"]))


def _words(texts: pa.Array) -> Words:
    return Words.split(pc.ascii_lower(texts), _SEPARATORS)


class Automaton:
    """An acyclic nondeterministic finite automaton (NFA). It starts at state 0, and states are topologically sorted."""

    def __init__(self, markup: str, vocabulary: dict[str, int]):
        """Compile a template, adding its words to ``vocabulary``. Raise ``ValueError`` for invalid markup."""
        self._vocabulary = vocabulary
        # Transitions per state: (symbol, next state, credit), where credit is 1 for a literal word and 0 otherwise.
        self._moves: dict[int, list[tuple[int, int, int]]] = defaultdict(list)
        self._final = self._fixed_words = 0
        optional_stack = []
        for i, part in enumerate(re.split(r"<<(.*?)>>", markup, flags=re.DOTALL)):
            if i % 2 == 0:
                self._append_wording(part)
            elif part.startswith("beginOptional"):
                optional_stack.append(self._final)
            elif part == "endOptional" and optional_stack:
                self._join([optional_stack.pop(), self._final])
            elif var_match := re.fullmatch(
                r'var;.*\bmatch="([^"]*)".*', part, re.DOTALL
            ):
                self._append_replaceable(var_match[1])
            else:
                raise ValueError(f"Unknown or unmatched markup <<{part}>>.")
        if optional_stack:
            raise ValueError("An optional region is not closed.")
        self.first_words = self._first_symbols(0)
        if _ANY in self.first_words:
            raise ValueError(
                "A template must begin with wording, and some of its wording must be mandatory."
            )

    def _symbols(self, text: str) -> list[int]:
        words = _words(pa.array([text])).values.to_pylist()
        return [
            self._vocabulary.setdefault(word, len(self._vocabulary)) for word in words
        ]

    def _step(self, state: int, symbol: int, credit: int = 0) -> int:
        self._final += 1
        self._moves[state].append((symbol, self._final, credit))
        return self._final

    def _join(self, states: list[int]) -> None:
        self._final += 1
        for state in set(states):
            self._moves[state].append((_SKIP, self._final, 0))

    def _append_wording(self, text: str) -> None:
        for symbol in self._symbols(text):
            self._step(self._final, symbol, credit=1)
            self._fixed_words += 1

    def _append_replaceable(self, pattern: str) -> None:
        entry_state = self._final

        def add_path(symbols: list[int]) -> list[int]:
            states = [entry_state]
            for symbol in symbols:
                states.append(self._step(states[-1], symbol))
            return states

        if bounds := re.fullmatch(r"\.\{(\d+),(\d+)\}", pattern):
            self._join(add_path([_ANY] * int(bounds[2]))[int(bounds[1]) :])
        elif re.search(r"[*+?()\[\]{}\\]", pattern):
            raise ValueError(
                f"A match is a bounded number of words or plain alternatives, not {pattern!r}."
            )
        else:
            self._join(
                [
                    add_path(self._symbols(alternative))[-1]
                    for alternative in pattern.split("|")
                ]
            )

    def _first_symbols(self, state: int) -> set[int]:
        """Return the symbols that can be consumed first from ``state``, plus ``_ANY`` if a match can end there."""
        if state == self._final:
            return {_ANY}
        first_sets = [
            self._first_symbols(to) if symbol == _SKIP else {symbol}
            for symbol, to, _ in self._moves[state]
        ]
        return set().union(*first_sets)

    def run(
        self, symbols: np.ndarray, starts: np.ndarray, limits: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Run the NFA from all ``starts`` up to their ``limits``. Return each best match's start, end and coverage."""
        # Each column is an NFA thread: index into starts, current position, and number of literal words matched.
        pending = {
            0: [np.array([np.arange(len(starts)), starts, np.zeros_like(starts)])]
        }
        while (state := min(pending, default=self._final)) != self._final:
            threads = _select_best_threads(
                np.hstack(pending.pop(state)), by_position=True
            )
            for symbol, next_state, credit in self._moves[state]:
                next_threads = threads
                if symbol != _SKIP:
                    is_match = (symbols.take(threads[1], mode="clip") == symbol) | (
                        symbol == _ANY
                    )
                    next_threads = threads[
                        :, is_match & (threads[1] < limits[threads[0]])
                    ] + [[0], [1], [credit]]
                if next_threads.size:
                    pending.setdefault(next_state, []).append(next_threads)
        accepted = np.hstack(pending.get(self._final, [np.zeros((3, 0), np.int64)]))
        start_ids, ends, scores = _select_best_threads(accepted, by_position=False)
        return (
            starts[start_ids],
            ends,
            scores / self._fixed_words if self._fixed_words else np.ones(len(ends)),
        )


def _select_best_threads(threads: np.ndarray, by_position: bool) -> np.ndarray:
    """Keep the best thread per start, or per start and position if ``by_position`` is set.

    Threads are ranked by the number of literal words matched, with ties broken by shortest match.
    """
    start_ids, positions, scores = threads
    sort_indices = np.lexsort(
        (-scores, positions, start_ids)
        if by_position
        else (positions, -scores, start_ids)
    )
    threads = threads[:, sort_indices]
    return threads[:, run_start_mask(*threads[: 1 + by_position])]


class LicenseScanner:
    """Scans a batch of texts by running each template's automaton from every candidate start word."""

    def __init__(self, templates: Sequence[tuple[str, str]]):
        if not templates:
            raise ValueError("A scan needs at least one template.")
        self._vocabulary: dict[str, int] = {}
        self._labels = [label for label, _ in templates]
        self._automata = [
            Automaton(markup, self._vocabulary) for _, markup in templates
        ]

    def scan(self, texts: pa.Array) -> list:
        words = _words(texts)
        symbols = (
            pc.index_in(words.values, pa.array(list(self._vocabulary)))
            .fill_null(-1)
            .to_numpy()
        )
        start_symbols = list(
            set().union(*(automaton.first_words for automaton in self._automata))
        )
        candidate_starts = np.flatnonzero(np.isin(symbols, start_symbols))
        limits = words.offsets[
            np.searchsorted(words.offsets, candidate_starts, "right")
        ]

        results = []
        for template_id, automaton in enumerate(self._automata):
            is_candidate = np.isin(
                symbols[candidate_starts], list(automaton.first_words)
            )
            starts, ends, coverage = automaton.run(
                symbols, candidate_starts[is_candidate], limits[is_candidate]
            )
            results.append(
                (np.full(len(starts), template_id, np.int32), starts, ends, coverage)
            )
        template_ids, starts, ends, coverage = map(np.concatenate, zip(*results))

        doc_starts = words.offsets[np.searchsorted(words.offsets, starts, "right") - 1]
        matches = pa.StructArray.from_arrays(
            [
                template_ids,
                pa.array(self._labels).take(template_ids),
                starts - doc_starts,
                ends - doc_starts,
                coverage,
            ],
            ["template", "label", "start", "end", "coverage"],
        )
        order = np.argsort(starts, kind="stable")
        return [
            words.counts,
            to_list_array(
                matches.take(order), np.searchsorted(starts[order], words.offsets)
            ),
        ]
