"""Bit-sliced Hamming comparison of 64-bit fingerprints, 64 candidates per machine word.

The fingerprints are transposed into bit planes: plane ``b`` holds bit ``b`` of every fingerprint, one word per block
of 64. Distances from one fingerprint to a whole block accumulate in bit-sliced counters, and the block is pruned as
soon as all of its distances exceed the radius.
"""

import numpy as np

from porchlight.llm.batches import indices_within_groups, slice_by_size

LANES = 64
_ALL_LANES = ~np.uint64(0)
_BLOCKS_PER_BATCH = 1 << 14


def find_component_roots(
    fingerprints: np.ndarray, bucket_sizes: np.ndarray, radius: int
) -> np.ndarray:
    """Return the smallest index in each fingerprint's connected component.

    Buckets are stored consecutively. Edges link fingerprints of the same bucket within Hamming distance ``radius``.
    """
    planes = _to_bit_planes(fingerprints)
    indices = np.arange(len(fingerprints))
    starts = indices + 1
    ends = np.repeat(np.cumsum(bucket_sizes), bucket_sizes)
    block_counts = np.where(starts < ends, (ends - 1) // LANES - starts // LANES + 1, 0)
    roots = indices.copy()
    for batch in slice_by_size(block_counts, _BLOCKS_PER_BATCH):
        probes = np.repeat(indices[batch], block_counts[batch])
        blocks = starts[probes] // LANES + indices_within_groups(block_counts[batch])
        masks = _lane_mask_from(starts[probes] - blocks * LANES) & ~_lane_mask_from(
            ends[probes] - blocks * LANES
        )
        matched, match_masks = _find_within_radius(
            planes, fingerprints[probes], blocks, masks, radius
        )
        hit, lane = np.divmod(
            np.flatnonzero(
                np.unpackbits(match_masks.view(np.uint8), bitorder="little")
            ),
            LANES,
        )
        roots = _union_sets(
            roots, probes[matched[hit]], blocks[matched[hit]] * LANES + lane
        )
    return roots


def _to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    padded = np.pad(fingerprints, (0, -len(fingerprints) % LANES))
    bits = np.unpackbits(
        padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"
    )
    return np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view(
        np.uint64
    )


def _lane_mask_from(lane: np.ndarray) -> np.ndarray:
    return np.where(
        lane < LANES,
        _ALL_LANES << np.clip(lane, 0, LANES - 1).astype(np.uint64),
        np.uint64(0),
    )


def _carry_save_add(
    a: np.ndarray, b: np.ndarray, c: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Add three bits in every lane and return the sum bits and the carry bits."""
    partial_sum = a ^ b
    return partial_sum ^ c, (a & b) | (partial_sum & c)


def _find_within_radius(
    planes: np.ndarray,
    probes: np.ndarray,
    blocks: np.ndarray,
    masks: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each probe with its block's selected lanes. Return the probe indices and lane masks of the matches."""
    # Bias the counters so that they overflow exactly when a distance exceeds the radius.
    width = max(2, radius.bit_length())
    bias = (1 << width) - 1 - radius
    counters = [
        np.full(len(probes), _ALL_LANES if bias >> i & 1 else 0, np.uint64)
        for i in range(width)
    ]
    active = np.arange(len(probes))
    for low in range(0, len(planes), 4):
        diff_bits = [
            planes[bit][blocks] ^ -(probes >> np.uint64(bit) & np.uint64(1))
            for bit in range(low, low + 4)
        ]
        counters[0], first_carry = _carry_save_add(counters[0], *diff_bits[:2])
        counters[0], second_carry = _carry_save_add(counters[0], *diff_bits[2:])
        counters[1], carry = _carry_save_add(counters[1], first_carry, second_carry)
        for i in range(2, width):
            counters[i], carry = counters[i] ^ carry, counters[i] & carry
        masks = masks & ~carry
        if not masks.all():
            keep = np.flatnonzero(masks)
            active, probes, blocks, masks, *counters = (
                arr[keep] for arr in (active, probes, blocks, masks, *counters)
            )
    return active, masks


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge linked sets by union-find, so edges need not be stored. Each entry points to its set's smallest index."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
