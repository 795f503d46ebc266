"""Per-shard suffix array construction by induced sorting (SA-IS), and the permuted LCP array.

See Nong, Zhang and Chan, "Two efficient algorithms for linear time suffix array construction", and
Kärkkäinen, Manzini and Puglisi, "Permuted longest-common-prefix array".
"""

from __future__ import annotations

import numpy as np

from spokemart.llm.corpus import concat_ranges, run_starts

_PENDING = -1

# Batch size limits for vectorizing over filled slots. Below the minimum, a plain loop is faster.
_SHORTEST_STRETCH, _LONGEST_STRETCH = 96, 1 << 16


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Return the start positions of a byte array's suffixes in lexicographic order."""
    return _sort_suffixes(np.append(text.astype(np.int16) + 1, np.int16(0)))[1:]


def permuted_lcp(text: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return, in text order, each suffix's LCP length with its predecessor in `suffix_array`.

    Most values are one less than the previous position's. Only the remaining (irreducible) values
    are computed by comparing bytes.
    """
    size = len(text)
    predecessor = np.empty(size, np.int32)
    predecessor[suffix_array] = np.append(size, suffix_array)[:-1]
    padded = np.append(text, np.zeros(16, np.uint8))
    is_reducible = np.zeros(size, bool)
    is_reducible[1:] = (predecessor[1:] == predecessor[:-1] + 1) & (
        text[:-1] == padded[predecessor[:-1]]
    )

    words = sliding_uint64_view(padded)
    match_ends = np.zeros(size, np.int32)
    starts = (~is_reducible).nonzero()[0].astype(np.int32)
    pos, pred_pos = starts, predecessor[starts]
    while starts.size:
        differences = words[pos] ^ words[pred_pos]
        equal_bytes = np.bitwise_count((differences - 1) & ~differences) // 8
        equal_bytes = np.minimum(equal_bytes, size - np.maximum(pos, pred_pos))
        match_ends[starts] = pos + equal_bytes
        active = equal_bytes == 8
        starts = starts[active]
        pos = pos[active] + 8
        pred_pos = pred_pos[active] + 8
    return np.maximum.accumulate(match_ends) - np.arange(size, dtype=np.int32)


def sliding_uint64_view(text: np.ndarray) -> np.ndarray:
    """Return a view of each sliding 8-byte window as a little-endian uint64."""
    return np.ndarray(len(text) - 7, "<u8", text, strides=1)


def _sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array of `symbols`, which must end with a unique zero sentinel."""
    is_s_type = _classify_suffixes(symbols)
    is_lms = is_s_type & ~np.append(len(symbols) > 1, is_s_type[:-1])
    lms_positions = is_lms.nonzero()[0]
    order = _induced_sort(
        symbols, is_s_type, lms_positions[symbols[lms_positions].argsort(kind="stable")]
    )
    lms_order = (is_lms.cumsum(dtype=np.int32) - 1)[order[is_lms[order]]]
    ranks = _rank_lms_substrings(symbols, lms_positions, lms_order)
    if ranks.max() + 1 < len(ranks):
        lms_order = _sort_suffixes(ranks)
    return _induced_sort(symbols, is_s_type, lms_positions[lms_order])


def _classify_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Return whether each suffix is S-type (smaller than the next). The last is always S-type."""
    starts = run_starts(symbols)
    run_is_s_type = np.append(np.diff(symbols[starts]) > 0, True)
    return np.repeat(run_is_s_type, np.diff(starts, append=len(symbols)))


def _rank_lms_substrings(
    symbols: np.ndarray, lms_positions: np.ndarray, lms_order: np.ndarray
) -> np.ndarray:
    """Assign dense ranks to the sorted LMS (leftmost S-type) substrings."""
    starts = lms_positions[lms_order]
    lengths = np.diff(lms_positions, append=lms_positions[-1])[lms_order] + 1
    same_length = (lengths[1:] == lengths[:-1]).nonzero()[0] + 1
    lengths = lengths[same_length]
    differs = (
        symbols[concat_ranges(starts[same_length], lengths)]
        != symbols[concat_ranges(starts[same_length - 1], lengths)]
    )
    is_new = np.ones(len(starts), bool)
    is_new[same_length] = np.logical_or.reduceat(differs, lengths.cumsum() - lengths)
    ranks = np.empty(len(starts), np.int32)
    ranks[lms_order] = is_new.cumsum() - 1
    return ranks


def _induced_sort(
    symbols: np.ndarray, is_s_type: np.ndarray, sorted_lms: np.ndarray
) -> np.ndarray:
    """Place the sorted LMS suffixes at the ends of their buckets, then induce all the others."""
    sizes = np.bincount(symbols)
    ends = sizes.cumsum()
    is_l_slot = np.zeros(len(symbols), bool)
    is_l_slot[
        concat_ranges(
            ends - sizes, np.bincount(symbols[~is_s_type], minlength=len(sizes))
        )
    ] = True

    # Position 0 has no predecessor, so it is a safe placeholder for slots the first pass leaves empty.
    order = np.where(is_l_slot, np.int32(_PENDING), np.int32(0))
    lms_offsets = ends - np.bincount(symbols[sorted_lms], minlength=len(sizes)).cumsum()
    order[lms_offsets[symbols[sorted_lms]] + np.arange(len(sorted_lms))] = sorted_lms
    _induction_pass(
        order, ends - sizes, np.insert(np.where(is_s_type, -1, symbols), 0, -1)
    )
    order[1:][~is_l_slot[1:]] = _PENDING
    _induction_pass(
        order[::-1],
        len(symbols) - ends,
        np.insert(np.where(is_s_type, symbols, -1), 0, -1),
    )
    return order


def _induction_pass(
    order: np.ndarray, heads: np.ndarray, pred_buckets: np.ndarray
) -> None:
    """Scan `order`, inserting each suffix's predecessor at the head of its bucket, if any."""
    slots = memoryview(order)
    next_slot = memoryview(heads)
    buckets = memoryview(pred_buckets)
    offset, batch_size = 0, _LONGEST_STRETCH
    while offset < len(order):
        pending = order[offset : offset + batch_size] == _PENDING
        num_ready = int(pending.argmax()) or len(pending)
        batch_size = min(4 * max(num_ready, _SHORTEST_STRETCH), _LONGEST_STRETCH)
        if num_ready < _SHORTEST_STRETCH:
            for suffix in slots[offset : offset + _SHORTEST_STRETCH]:
                if (bucket := buckets[suffix]) >= 0:
                    slots[next_slot[bucket]] = suffix - 1
                    next_slot[bucket] += 1
            offset += _SHORTEST_STRETCH
            continue
        suffixes = order[offset : offset + num_ready]
        targets = pred_buckets[suffixes]
        by_bucket = targets.argsort(kind="stable")[np.count_nonzero(targets < 0) :]
        targets = targets[by_bucket]
        target_slots = (
            heads[targets] + np.arange(len(targets)) - targets.searchsorted(targets)
        )
        order[target_slots] = suffixes[by_bucket] - 1
        np.maximum.at(heads, targets, target_slots + 1)
        offset += num_ready
