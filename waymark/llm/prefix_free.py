"""Prefix-free parsing of bytes, and suffix sorting based on that parse. Depends only on NumPy.

A *trigger* is a window whose minimum rolling hash lies at one of its ends. Triggers are content-defined, so identical
text has identical triggers, and any ``gap`` consecutive positions contain one. A *phrase* runs from one trigger to
the end of the next, and owns the positions up to the start of that closing trigger. Every suffix of the text is
thus a suffix of a phrase followed by a suffix of the parse. Since no phrase suffix is a prefix of another, suffixes
sort by phrase suffix and then by parse suffix. See Boucher et al., "Prefix-free parsing for building big BWTs"
(2019).

To find repeats of ``depth`` bytes, suffixes only need sorting by their first ``depth`` bytes. A phrase's *context* is
its bytes plus as much of the following parse as its suffixes span. Its *core* is the part, starting at the closing
trigger, that all of those suffixes cover. Suffixes that share their first ``depth`` bytes have the same core, so the
suffixes of each core can be sorted independently.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

MAX_TRIGGER_GAP = 1000

_HASHED_BYTES = 8
_HASH_BASE = np.uint32(0x9E3779B1)
_REFINEMENT = 8


@dataclass(frozen=True)
class Parsing:
    """A parsing scheme for finding repeats of ``depth`` bytes, with triggers at most ``gap`` bytes apart."""

    depth: int
    gap: int

    @classmethod
    def coarse_to_fine(cls, depth: int) -> Iterator["Parsing"]:
        """Yield parsings by increasing core length. In the last, each position is a phrase whose core is its context."""
        gap = min(MAX_TRIGGER_GAP, (depth - _HASHED_BYTES + 1) // 2)
        while gap > 1:
            yield cls(depth, gap)
            gap //= _REFINEMENT
        yield cls(depth, 1)

    @property
    def core_bytes(self) -> int:
        """The length of a core, in bytes."""
        return self.depth - self.gap + 1

    def phrases(self, data: bytes, text_ends: np.ndarray) -> tuple[np.ndarray, ...]:
        """Parse the texts concatenated in ``data``, each at least ``depth`` bytes long, into phrases.

        Returns each phrase's text index, first and last owned positions, and closing trigger. A position is owned
        only if at least ``depth`` bytes remain in its text.
        """
        text_starts = np.concatenate([[0], text_ends[:-1]])
        max_positions = text_ends - self.depth
        triggers = self._triggers(np.frombuffer(data, np.uint8))
        text_indices = np.searchsorted(text_ends, triggers, side="right")
        first = np.maximum(
            np.concatenate([[0], triggers[:-1] + 1]), text_starts[text_indices]
        )
        last = np.minimum(triggers, max_positions[text_indices])
        is_nonempty = first <= last
        return (
            text_indices[is_nonempty],
            first[is_nonempty],
            last[is_nonempty],
            triggers[is_nonempty],
        )

    def repeated_runs(
        self, contexts: Sequence[bytes], trigger_offsets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Sort the suffixes of ``contexts``, whose triggers are at ``trigger_offsets``, and find the duplicates.

        Returns the context index and the first and last position in that context for each run of repeated suffixes.
        """
        splits = list(zip(contexts, trigger_offsets.tolist()))
        # Reverse the phrases so that those with a common suffix sort next to each other.
        phrase_rank, phrase_lcp = _compute_ranks_and_lcp(
            [context[:offset][::-1] for context, offset in splits], self.gap
        )
        parse_rank, parse_lcp = _compute_ranks_and_lcp(
            [context[offset:] for context, offset in splits], self.depth
        )
        min_lengths = (
            trigger_offsets
            + self.depth
            - np.fromiter(map(len, contexts), np.int64, len(contexts))
        )

        repeat_mask = np.zeros((len(contexts), self.gap + 2), np.int8)
        for length in range(self.gap):
            # Sort the suffixes that start this many bytes before their trigger by phrase suffix, then parse suffix.
            rows = np.flatnonzero((min_lengths <= length) & (length <= trigger_offsets))
            phrase_suffix = np.cumsum(phrase_lcp < length)[phrase_rank[rows]]
            parse_suffix = np.cumsum(parse_lcp < self.depth - length)[parse_rank[rows]]
            ranks = phrase_suffix * (len(contexts) + 1) + parse_suffix
            order = np.argsort(ranks)
            ties = np.flatnonzero(np.diff(ranks[order]) == 0)
            duplicate_rows = rows[order[np.concatenate([ties, ties + 1])]]
            repeat_mask[
                duplicate_rows, trigger_offsets[duplicate_rows] - length + 1
            ] = 1
        edges = np.diff(repeat_mask, axis=1)
        context_indices, run_starts = np.nonzero(edges == 1)
        return context_indices, run_starts, np.nonzero(edges == -1)[1] - 1

    def _triggers(self, data: np.ndarray) -> np.ndarray:
        if self.gap == 1:
            return np.arange(len(data))
        hashes, width = data * _HASH_BASE, 1
        while width < _HASHED_BYTES:
            hashes = (
                hashes[:-width] * np.uint32(pow(int(_HASH_BASE), width, 2**32))
                + hashes[width:]
            )
            width *= 2
        window_min, width = hashes, 1
        while width <= self.gap:
            step = min(width, self.gap + 1 - width)
            window_min = np.minimum(window_min[:-step], window_min[step:])
            width += step
        return np.flatnonzero(
            (window_min == hashes[: -self.gap]) | (window_min == hashes[self.gap :])
        )


def _compute_ranks_and_lcp(
    strings: list[bytes], width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each string's sort rank and, per rank, the longest common prefix (LCP) length with the previous one."""
    padded = np.array(strings, f"S{width}")
    order = np.argsort(padded)
    matrix = padded[order].view(np.uint8).reshape(-1, width)
    mismatches = matrix[1:] != matrix[:-1]
    lcp = np.where(mismatches.any(axis=1), mismatches.argmax(axis=1), width)
    return np.argsort(order), np.concatenate([[width], lcp])
