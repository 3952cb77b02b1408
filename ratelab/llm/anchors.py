"""Minimizer anchors for matching identical substrings at any position.

A window is any fixed-length substring of a text. Its anchor, or minimizer, is the shorter substring
within it that has the smallest hash, so identical windows have identical anchors. Adjacent windows
usually share an anchor.
"""

from typing import NamedTuple

import numpy as np

from ratelab.llm import batches

# Windows are hashed in segments that fit in the CPU cache. A position in a segment fits in 16 bits.
SEGMENT_SIZE = 1 << 14
MAX_WINDOW = 1 << 15
POSITION_MASK = np.uint32(0xFFFF)

# The anchor never changes in text like ``-----``, so runs also end after about this many windows.
RUN_WINDOWS = 256


class AnchorRuns(NamedTuple):
    """Runs of consecutive windows that share an anchor and begin in ``[start, end)``."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    anchor: np.ndarray
    n_occurrences: np.ndarray


def runs(
    data: np.ndarray, offsets: np.ndarray, window: int, anchor_length: int
) -> AnchorRuns:
    """Assign every window of each text in ``data`` to one run, independently of other texts."""
    starts, positions, anchors = _find_minimizers(data, window, anchor_length)
    ends = np.append(starts[1:], len(data))[: len(starts)]
    text_indices = np.searchsorted(offsets, positions, "right") - 1
    starts = np.maximum(starts - offsets[text_indices], 0)
    ends = (
        np.minimum(ends, offsets[text_indices + 1] - window + 1) - offsets[text_indices]
    )
    text_indices, starts, ends, anchors = (
        values[starts < ends] for values in (text_indices, starts, ends, anchors)
    )

    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = (
        np.diff(text_indices) | np.diff(anchors) | np.diff(starts // RUN_WINDOWS)
    )
    boundaries = np.flatnonzero(is_boundary)
    first, last = boundaries[:-1], boundaries[1:] - 1
    return AnchorRuns(
        text_indices[first],
        starts[first],
        ends[last],
        anchors[first],
        np.diff(boundaries),
    )


def _find_minimizers(data: np.ndarray, window: int, anchor_length: int) -> np.ndarray:
    """Return the windows where the anchor moves, with its position and hash (leftmost on ties)."""
    segment_minimizers = [np.empty((3, 0), np.int64)]
    positions = np.arange(SEGMENT_SIZE + window, dtype=np.uint32)
    for start in range(0, len(data) - window + 1, SEGMENT_SIZE):
        hashes = _rolling_hashes(
            data[start : start + SEGMENT_SIZE + window - 1], anchor_length
        )
        min_keys = (hashes >> np.uint64(32)).astype(
            np.uint32
        ) & ~POSITION_MASK | positions[: len(hashes)]
        for step in _doubling_steps(1, window - anchor_length + 1):
            min_keys = np.minimum(min_keys[:-step], min_keys[step:])
        change_points = np.flatnonzero(
            np.concatenate([[True], min_keys[1:] != min_keys[:-1]])
        )
        anchor_positions = (min_keys[change_points] & POSITION_MASK).astype(np.int64)
        segment_minimizers.append(
            np.stack(
                [
                    start + change_points,
                    start + anchor_positions,
                    hashes[anchor_positions].view(np.int64),
                ]
            )
        )
    minimizers = np.concatenate(segment_minimizers, axis=1)
    return minimizers.compress(np.diff(minimizers[1], prepend=-1) > 0, axis=1)


def _rolling_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash the ``length`` bytes starting at each position."""
    prefix_length = min(length, 8)
    hashes = (
        batches.sliding_uint64(data)[: len(data) - prefix_length + 1]
        & batches.LOW_BYTES[prefix_length]
    )
    for step in _doubling_steps(prefix_length, length):
        hashes = batches.mix_hashes(hashes[:-step]) + hashes[step:]
    return batches.mix_hashes(hashes)


def _doubling_steps(width: int, target: int) -> list[int]:
    """Return the shifts that grow a range to ``target`` by merging it with shifted copies."""
    steps = []
    while width < target:
        steps.append(min(width, target - width))
        width += steps[-1]
    return steps
