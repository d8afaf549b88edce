"""Content-defined chunking: split bytes into phrases at cut points that depend only on nearby bytes.

A repeated passage is therefore chunked identically wherever it occurs, except at its two ends.
"""

from __future__ import annotations

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import xxhash

from tillstar.llm.texts import mix64

GRAM_BYTES = 8


class Run(NamedTuple):
    """Consecutive ``windows`` from ``start``, either all ``proven`` repeats or all unverified.

    ``anchor`` is the symbol of their first inner phrase, which is the same for equal windows.
    """

    start: int
    windows: int
    proven: bool
    anchor: int
    content: bytes


class Phrases(NamedTuple):
    """The cut points (``cuts``) of concatenated texts, with the text offsets in ``bounds``.

    For each cut, ``symbols`` identifies the phrase starting there, and ``shared`` counts the
    consecutive phrases from there that also occur elsewhere. Both are 0 at the last cut of a text.
    """

    bounds: np.ndarray
    cuts: np.ndarray
    symbols: np.ndarray
    shared: np.ndarray

    def digests(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash byte spans that lie between cuts of a single text. Equal hashes imply equal bytes."""
        first_cut = self.cuts.searchsorted(starts, "right") - 1
        last_cut = self.cuts.searchsorted(ends)
        digests = mix64(
            ((starts - self.cuts[first_cut]) << 32 | ends - starts).view(np.uint64)
        )
        for step in range((last_cut - first_cut).max(initial=0)):
            active = np.flatnonzero(first_cut + step < last_cut)
            symbols = self.symbols[first_cut[active] + step].view(np.uint64)
            digests[active] = mix64(digests[active] ^ symbols)
        return digests.view(np.int64)


class PhraseChunker:
    """Splits text into phrases to find repeated *windows*, substrings of ``length`` bytes.

    A cut is placed where the hash of the next ``GRAM_BYTES`` bytes is the strict minimum within a
    radius. A window's *inner* phrases are those whose cuts depend only on its own bytes; it has at
    most ``depth`` of them.
    """

    def __init__(self, length: int) -> None:
        self.length = length
        self._radius = 1 << (max(length // 12, 1).bit_length() - 1)
        self._last_inner_cut = length - self._radius - GRAM_BYTES
        self.depth = max(1, (self._last_inner_cut - self._radius) // (self._radius + 1))

    def cuts(self, text: bytes) -> np.ndarray:
        num_grams = len(text) - GRAM_BYTES + 1
        radius = self._radius
        if num_grams <= 2 * radius:
            return np.empty(0, np.int64)
        mixed = np.ndarray(num_grams, "<u8", text, strides=(1,)) * np.uint64(
            0x9E3779B97F4A7C15
        )
        hashes = rolling_min = (mixed >> np.uint64(32)).astype(np.uint32)
        for power in range(radius.bit_length() - 1):
            rolling_min = np.minimum(
                rolling_min[: -(1 << power)], rolling_min[1 << power :]
            )
        neighbour_min = np.minimum(
            rolling_min[: num_grams - 2 * radius], rolling_min[radius + 1 :]
        )
        return np.flatnonzero(hashes[radius:-radius] < neighbour_min) + radius

    def runs(self, phrases: Phrases) -> tuple[np.ndarray, dict[str, np.ndarray]]:
        """Find candidate repeated windows. Return the run count per text, and the runs as columns.

        A window covered by shared phrases is a proven repeat. Any other window is pruned unless all
        its inner phrases match, in which case it is unverified. A window with no inner phrases, as
        in a single word repeated many times, is also unverified. Runs are returned without content,
        but proven runs with the same ``digest`` have the same content.
        """
        bounds, cuts, symbols, shared = phrases
        matched = np.flatnonzero(shared)
        match_ends = np.zeros(len(cuts) + 1, np.int64)
        match_ends[matched + 1] = cuts[matched + shared[matched]]
        breakpoints = [bounds, bounds - self.length + 1, cuts - self._radius + 1]
        breakpoints += [
            cuts - self._last_inner_cut,
            cuts[matched],
            match_ends[matched + 1] - self.length + 1,
        ]
        edges = np.sort(np.concatenate(breakpoints).clip(0), kind="stable")
        edges = edges[np.diff(edges, prepend=-1) > 0]
        starts = edges[:-1]

        doc_indices = bounds.searchsorted(starts, "right") - 1
        first_cut = cuts.searchsorted(starts + self._radius)
        num_inner = (
            cuts.searchsorted(starts + self._last_inner_cut, "right") - 1 - first_cut
        )
        covered_to = np.maximum.accumulate(match_ends)[
            cuts.searchsorted(starts, "right")
        ]
        in_bounds = starts + self.length <= bounds[doc_indices + 1]
        is_candidate = in_bounds & (np.append(shared, 0)[first_cut] >= num_inner)
        proven = (covered_to >= starts + self.length) & (num_inner > 0)
        run_keys = (
            np.where(num_inner > 0, 2 * first_cut + proven + 1, -1 - doc_indices)
            * is_candidate
        )
        changes = np.flatnonzero(np.diff(run_keys, prepend=0, append=0))
        start_indices, stop_indices = (
            indices[is_candidate[changes[:-1]]]
            for indices in (changes[:-1], changes[1:])
        )

        starts = edges[start_indices]
        stops = edges[stop_indices]
        doc_indices = doc_indices[start_indices]
        proven = proven[start_indices]
        digests = np.zeros(len(start_indices), np.int64)
        digests[proven] = phrases.digests(
            starts[proven], stops[proven] + self.length - 1
        )
        return np.bincount(doc_indices, minlength=len(bounds) - 1), {
            "start": (starts - bounds[doc_indices]).astype(np.int32),
            "windows": (stops - starts).astype(np.int32),
            "proven": proven,
            "anchor": np.append(symbols, 0)[first_cut[start_indices]]
            * (num_inner[start_indices] > 0),
            "digest": digests,
        }


def symbols_of(text: bytes, cuts: np.ndarray) -> list[int]:
    return [_hash_phrase(text[start:end]) for start, end in pairwise(cuts.tolist())]


def _hash_phrase(phrase: bytes) -> int:
    return xxhash.xxh3_64_intdigest(phrase) >> 1
