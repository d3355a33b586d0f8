"""Task-local routines for passage deduplication: compact windows, MinHash signatures and candidate verification.

Compact windows are from Feng and Deng (2021). In the Cartesian tree of a text's shingle hashes, a node is the minimum
of every subsequence that contains it and stays within its subtree. One node therefore represents all those
subsequences, and only about ``2 / width`` of the nodes have a subtree as wide as a passage.

Throughout this module, ``own`` is the query text being checked and ``source`` is a text it may duplicate.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from rowtrail.llm.blocks import argsort_hashes, is_group_start
from rowtrail.llm.text import GOLDEN_RATIO_64, hash_at_offsets, hash_spans, mix_hashes
from rowtrail.session import register_pickle_by_value

register_pickle_by_value(__name__)

LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)
# Ties between equal hashes are broken by hashed position, which keeps the tree shallow for repetitive text.
HASH_MULTIPLIER = 0x9E3779B1
HASH_MULTIPLIER_INVERSE = pow(HASH_MULTIPLIER, -1, 1 << 32)
ROUNDING_TOLERANCE = 1e-6
SCORING_BATCH_SHINGLES = 1 << 16
# Witnesses are selected iteratively. Each iteration takes at most one per this many shingles.
SHINGLES_PER_WITNESS = 8
# A shingle or link is rare if it occurs in at most one in this many candidate sources.
RARE_AMONG = 8
# Lookback window sentinels: a shingle that was not requested, and one that occurred earlier in the same text.
BLANK, REPEATED = 0, 1
# Sentinel that replaces the anchor when a shingle is not at its usual distance from it.
MISPLACED = 2


@dataclass(frozen=True)
class PassageSearchConfig:
    """Search settings. A passage needs at least ``min_words`` and this shingle Jaccard ``similarity`` to its source.

    Subsequences are candidates if all ``hashes_per_band`` MinHash values match in any one of the LSH ``bands``. The
    defaults give 95% recall for the shortest passages at the similarity threshold, and higher recall for all others.
    Text left unresolved by its first comparison is searched again with ``retry_bands``, including the initial bands.
    """

    min_words: int = 50
    shingle_words: int = 5
    similarity: float = 0.8
    bands: int = 3
    hashes_per_band: int = 2
    retry_bands: int = 6

    @property
    def width(self) -> int:
        """Minimum passage length in shingles."""
        return self.min_words - self.shingle_words + 1

    @property
    def lead_in(self) -> int:
        """Lookback window size before a shared shingle. A smaller one would prune fewer sources but miss no matches."""
        return self.width // 4 + 1


class Shingled(NamedTuple):
    """The hash of the shingle starting at each word, and each word's start and end byte offsets."""

    shingles: np.ndarray
    begins: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, text: bytes, search: PassageSearchConfig) -> "Shingled":
        codes = np.frombuffer(text, np.uint8)
        in_word = (codes != ord(" ")) & ((codes < ord("\t")) | (codes > ord("\r")))
        word_bounds = np.flatnonzero(np.diff(in_word, prepend=False, append=False))
        begins, ends = word_bounds.reshape(-1, 2).T.copy()
        return cls(
            hash_at_offsets(
                hash_spans(text.lower(), begins, ends), range(search.shingle_words)
            ),
            begins,
            ends,
        )


class ShingledTexts(NamedTuple):
    """Batched ``Shingled`` for vectorized processing. ``starts`` and ``stops`` delimit each text's shingles."""

    shingles: np.ndarray
    begins: np.ndarray
    ends: np.ndarray
    starts: np.ndarray
    stops: np.ndarray

    @classmethod
    def of(cls, texts: list[bytes], search: PassageSearchConfig) -> "ShingledTexts":
        joined = Shingled.of(b"\n".join(texts), search)
        offsets = text_offsets(texts)
        bounds = np.searchsorted(joined.begins, offsets)
        shifts = np.repeat(offsets[:-1], np.diff(bounds))
        stops = bounds[1:] - search.shingle_words + 1
        starts = bounds[:-1]
        return cls(
            joined.shingles,
            joined.begins - shifts,
            joined.ends - shifts,
            starts,
            np.maximum(starts, stops),
        )

    def each(self) -> Iterator[Shingled]:
        starts = self.starts.tolist()
        for start, stop, next_start in zip(
            starts, self.stops.tolist(), [*starts[1:], None]
        ):
            yield Shingled(
                self.shingles[start:stop],
                self.begins[start:next_start],
                self.ends[start:next_start],
            )

    def without(self, skip_mask: np.ndarray) -> "ShingledTexts":
        return self._replace(stops=np.where(skip_mask, self.starts, self.stops))

    def subsequence_stops(self, search: PassageSearchConfig) -> np.ndarray:
        """Return each text's exclusive upper bound on the start position of a passage-length subsequence."""
        return np.maximum(self.starts, self.stops - search.width + 1)

    def places(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and position of every shingle that does not cross a text boundary."""
        return _expand_ranges(self.starts, self.stops)


class SharedRuns(NamedTuple):
    """Contiguous shingle runs that query texts share with their sources, with ``_cumulative_surplus`` at both ends.

    ``source_extents`` holds, per pair, the byte length from the source's first shared shingle to the end of its last.
    """

    pairs: np.ndarray
    firsts: np.ndarray
    lasts: np.ndarray
    first_surplus: np.ndarray
    last_surplus: np.ndarray
    source_extents: np.ndarray

    @classmethod
    def of(
        cls, own: ShingledTexts, source: ShingledTexts, search: PassageSearchConfig
    ) -> "SharedRuns":
        (pairs, positions), (source_pairs, source_positions) = (
            own.places(),
            source.places(),
        )
        keys = _hash_row_shingles(own.shingles[positions], pairs)
        source_keys = _hash_row_shingles(
            source.shingles[source_positions], source_pairs
        )
        candidates = _bitmap_prefilter(source_keys, keys)
        source_pairs = source_pairs[candidates]
        source_positions = source_positions[candidates]
        key_ids, source_key_ids, n_keys = _factorize_keys(keys, source_keys[candidates])
        hits = np.flatnonzero(_indices_to_mask(key_ids, n_keys)[source_key_ids])
        extents = np.zeros(len(own.starts), np.int64)
        first_hits, last_hits = hits[_group_bounds(is_group_start(source_pairs[hits]))]
        ends = source.ends[source_positions[last_hits] + search.shingle_words - 1]
        extents[source_pairs[first_hits]] = (
            ends - source.begins[source_positions[first_hits]]
        )
        is_shared = _indices_to_mask(source_key_ids, n_keys)[key_ids]
        is_run_start = is_group_start(key_ids)
        is_unique = is_run_start & (np.bincount(key_ids[is_run_start])[key_ids] == 1)
        surplus = _cumulative_surplus(
            is_shared & is_run_start, ~is_shared & is_unique, search
        )
        shared = np.flatnonzero(is_shared)
        firsts, lasts = shared[
            _group_bounds(
                is_group_start(pairs[shared], shared - np.arange(len(shared)))
            )
        ]
        return cls(
            pairs[firsts],
            positions[firsts],
            positions[lasts],
            surplus[firsts],
            surplus[lasts],
            extents,
        )

    def gaps(self) -> np.ndarray:
        return self.firsts[1:] - self.lasts[:-1] - 1

    def are_wide(
        self, lefts: np.ndarray, rights: np.ndarray, search: PassageSearchConfig
    ) -> np.ndarray:
        return self.lasts[rights] - self.firsts[lefts] + 1 >= max(search.width, 2)

    def stretches(self, search: PassageSearchConfig) -> np.ndarray:
        """Split at gaps of half a passage or more, and return the first and last run of each passage-length span."""
        is_span_start = is_group_start(self.pairs)
        is_span_start[1:] |= 2 * self.gaps() >= search.width
        bounds = _group_bounds(is_span_start)
        return bounds[:, self.are_wide(*bounds, search)]


class ShingleLinks(NamedTuple):
    """Counts of texts in which ``shingle`` follows ``earlier``, separated by ``between`` other shingles.

    For anchor links, ``earlier`` is the anchor, which may lie on either side, and ``between`` is the distance from it.
    """

    shingle: np.ndarray
    earlier: np.ndarray
    between: np.ndarray
    n_holders: np.ndarray


def text_offsets(texts: list[bytes]) -> np.ndarray:
    """Return each text's start offset when joined by one-byte separators, plus the offset where another would start."""
    return np.cumsum([0, *(len(text) + 1 for text in texts)])


def fast_isin(values: np.ndarray, test_values: np.ndarray) -> np.ndarray:
    """Test membership like ``np.isin``, but several times faster on passage-sized arrays."""
    if not (len(values) and len(test_values)):
        return np.zeros(len(values), bool)
    sorted_values = np.sort(test_values)
    return sorted_values.take(sorted_values.searchsorted(values), mode="clip") == values


def build_compact_windows(
    hashes: np.ndarray, lefts: np.ndarray, rights: np.ndarray, width: int
) -> np.ndarray:
    """Build the Cartesian tree of each ``[left, right)`` range level by level, keeping nodes at least ``width`` wide.

    Returns three rows, sorted by node position: subtree start, node position and subtree end.
    """
    keys = (
        np.arange(len(hashes) + 1, dtype=np.uint32) * np.uint32(HASH_MULTIPLIER)
    ).astype(np.uint64)
    keys[:-1] |= hashes & ~LOW_32_BITS_MASK
    levels = [np.empty((3, 0), np.int64)]
    while (is_wide := rights - lefts >= width).any():
        lefts, rights = lefts[is_wide], rights[is_wide]
        minima = np.minimum.reduceat(keys, _interleave(lefts, rights))[::2]
        nodes = ((minima * np.uint64(HASH_MULTIPLIER_INVERSE)) & LOW_32_BITS_MASK).view(
            np.int64
        )
        levels.append(np.array([lefts, nodes, rights]))
        lefts = _interleave(lefts, nodes + 1)
        rights = _interleave(nodes, rights)
    windows = np.concatenate(levels, axis=1)
    return windows[:, np.argsort(windows[1])]


def compute_band_signatures(
    shingles: np.ndarray,
    lefts: np.ndarray,
    rights: np.ndarray,
    band: int,
    search: PassageSearchConfig,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Join the compact windows of a band's hash functions on the start positions they cover.

    Returns the first start, last start and signature of each interval of start positions whose subsequences of
    ``width`` shingles share all of the band's MinHash values.
    """
    firsts, lasts, min_hashes = [], [], []
    for hash_index in range(
        band * search.hashes_per_band, (band + 1) * search.hashes_per_band
    ):
        hashes = mix_hashes(mix_hashes(shingles + np.uint64(hash_index + 1)))
        starts, nodes, stops = build_compact_windows(
            hashes, lefts, rights, search.width
        )
        firsts.append(np.maximum(starts, nodes - search.width + 1))
        lasts.append(np.minimum(nodes, stops - search.width))
        min_hashes.append(hashes[nodes])
    # Each hash function's intervals partition the same start positions, so merging their bounds intersects them.
    first = _merge_bounds(firsts)
    last = _merge_bounds(lasts)
    return (
        first,
        last,
        sum(
            values[np.searchsorted(bounds, first, "right") - 1]
            for bounds, values in zip(firsts, min_hashes)
        ),
    )


def sliding_sums(values: np.ndarray, width: int) -> np.ndarray:
    """Sum each sliding window of ``width`` values. Over shingle hashes, this is a rolling hash of the subsequence."""
    prefix_sums = np.concatenate(
        [np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)]
    )
    return prefix_sums[width:] - prefix_sums[:-width]


def find_similar_spans(
    own: np.ndarray, source: np.ndarray, search: PassageSearchConfig
) -> Iterator[tuple[int, int, float]]:
    """Yield the first position, last position and similarity of each span of ``own`` matching a passage of ``source``.

    A span starts and ends on a shared shingle. It is repeatedly split at its widest gap while it fails the similarity
    check or contains a gap of at least half a passage, which is treated as original text.
    """
    pending = [np.flatnonzero(fast_isin(own, source))]
    while pending:
        shared = pending.pop()
        if len(shared) < 2 or shared[-1] - shared[0] + 1 < search.width:
            continue
        first, last, gaps = (
            int(shared[0]),
            int(shared[-1]),
            shared[1:] - shared[:-1] - 1,
        )
        span = own[first : last + 1]
        if (
            2 * gaps.max() < search.width
            and (score := _best_jaccard(span, source)) >= search.similarity
        ):
            yield first, last, score
        elif gaps.any():
            widest = np.flatnonzero(gaps == gaps.max())
            pending += np.split(shared, [widest[len(widest) // 2] + 1])
        else:
            is_exact_match = fast_isin(
                sliding_sums(span, search.width), sliding_sums(source, search.width)
            )
            yield from (
                (start, start + search.width - 1, 1.0)
                for start in first + np.flatnonzero(is_exact_match)
            )


def find_similar_spans_batch(
    own: ShingledTexts,
    source: ShingledTexts,
    search: PassageSearchConfig,
    runs: SharedRuns | None = None,
) -> Iterator[tuple[int, int, int, float]]:
    """Run a vectorized ``find_similar_spans`` over many text pairs, prefixing each result with its pair index."""
    runs = runs or SharedRuns.of(own, source, search)
    (lefts, rights), gaps = runs.stretches(search), runs.gaps()
    while len(lefts):
        lefts, rights = _split_until_feasible(runs, gaps, lefts, rights, search)
        pairs, firsts, lasts = runs.pairs[lefts], runs.firsts[lefts], runs.lasts[rights]
        starts, source_starts, source_stops, scores = (
            own.starts[pairs],
            source.starts[pairs],
            source.stops[pairs],
            np.empty(len(pairs)),
        )
        batch_ids = np.cumsum(source_stops - source_starts) // SCORING_BATCH_SHINGLES
        for batch in np.split(
            np.arange(len(pairs)), np.flatnonzero(is_group_start(batch_ids))
        )[1:]:
            spans = own.shingles, firsts[batch], lasts[batch] + 1
            scores[batch] = _best_jaccard_batch(
                *spans, source.shingles, source_starts[batch], source_stops[batch]
            )
        is_match, is_single_run = scores >= search.similarity, lefts == rights
        yield from zip(
            *(
                column[is_match].tolist()
                for column in (pairs, firsts - starts, lasts - starts, scores)
            )
        )
        for row in np.flatnonzero(~is_match & is_single_run):
            span = own.shingles[firsts[row] : lasts[row] + 1]
            offset = firsts[row] - starts[row]
            for first, last, score in find_similar_spans(
                span, source.shingles[source_starts[row] : source_stops[row]], search
            ):
                yield pairs[row], offset + first, offset + last, score
        lefts, rights = _split_at_widest_gap(
            gaps, lefts[~is_match & ~is_single_run], rights[~is_match & ~is_single_run]
        )


def find_candidate_spans(
    own: np.ndarray, is_known: np.ndarray, search: PassageSearchConfig
) -> Iterator[tuple[int, int]]:
    """Yield inclusive ranges that cover every similar span, assuming sources contain only the ``is_known`` shingles.

    A span has known endpoints, no gap of half a passage, and at least ``similarity`` of its distinct shingles known.
    Repeated unknown shingles are not counted, so that fraction is never underestimated.
    """
    if groups := _split_at_wide_gaps(is_known, search):
        surplus = _cumulative_surplus(is_known, ~is_known & _occurs_once(own), search)
        for shared in groups:
            # The first shingle adds less than one to the surplus, and the rest of that margin absorbs rounding error.
            if len(
                _find_nondecreasing_spans(
                    shared, surplus[shared] - 1, surplus[shared], search
                )[0]
            ):
                yield int(shared[0]), int(shared[-1])


def find_tight_candidate_spans(
    own: np.ndarray,
    is_known: np.ndarray,
    search: PassageSearchConfig,
    detours: np.ndarray | int,
    reentry_detours: np.ndarray | int,
) -> Iterator[tuple[int, int]]:
    """Like ``find_candidate_spans``, but with the tightest bounds. Equal shingles must have equal ``is_known`` values.

    Source-only shingles also lower the similarity. They precede each shared run except the one the source starts in:
    at least ``detours`` if it enters a run at that position, or ``reentry_detours`` if that is the span's first run.
    """
    if not (groups := _split_at_wide_gaps(is_known, search)):
        return
    is_counted = is_group_start(own)
    positions = np.arange(len(own))
    is_penalized = is_known & _occurs_once(own)
    misses = ~is_known & is_counted
    is_run_start = is_group_start(is_known)
    misses[is_counted] &= _occurs_once(own[is_counted])
    surplus = _cumulative_surplus(is_known & is_counted, misses, search)
    starts = np.maximum.accumulate(positions * is_run_start)
    costs = _compute_entry_costs(is_penalized * detours, search) * is_run_start
    waived_costs = np.maximum(
        np.maximum.accumulate(costs[::-1])[::-1]
        - _compute_entry_costs(is_penalized * reentry_detours, search),
        0,
    )
    start_scores = (
        surplus
        - np.cumsum(costs)
        - waived_costs
        - (1 - search.similarity)
        - ROUNDING_TOLERANCE
    )
    end_scores = surplus - np.cumsum(
        np.clip(costs[starts] - (positions - starts), 0, 1)
    )
    for shared in groups:
        firsts, lasts = _find_nondecreasing_spans(
            shared, start_scores[shared], end_scores[shared], search
        )
        if len(lasts):
            firsts = np.minimum.accumulate(firsts[::-1])[::-1]
            lefts, rights = _group_bounds(np.append(True, firsts[1:] > lasts[:-1]))
            yield from zip(firsts[lefts].tolist(), lasts[rights].tolist())


def compute_min_detours(text: bytes, search: PassageSearchConfig) -> np.ndarray:
    """Return, per shingle, the minimum number of unshared shingles before it in a text that lacks its predecessor.

    Those shingles end with its leading words. If these words occur nowhere else in ``text``, they cannot be shared.
    """
    words = Shingled.of(text, PassageSearchConfig(shingle_words=1)).shingles
    detours = np.zeros(max(len(words) - search.shingle_words + 1, 0), np.int64)
    for length in range(1, search.shingle_words):
        detours += _occurs_once(hash_at_offsets(words, range(length)))[: len(detours)]
    return detours


def select_witness_positions(
    own: np.ndarray,
    n_holders: np.ndarray,
    search: PassageSearchConfig,
    detours: np.ndarray | int = 0,
) -> np.ndarray:
    """Return positions of distinct, preferably rare shingles such that any similar span's source has at least one.

    The rarest shingles are selected until the rest cannot form a span. Shingles with zero ``n_holders`` (document
    frequency) occur in no source.
    """
    _, positions, shingle_ids = np.unique(own, return_index=True, return_inverse=True)
    doc_freqs = n_holders[positions]
    is_remaining = doc_freqs > 0
    while spans := list(
        find_tight_candidate_spans(
            own, is_remaining[shingle_ids], search, detours, detours
        )
    ):
        for first, last in spans:
            candidates = np.unique(shingle_ids[first : last + 1])
            candidates = candidates[is_remaining[candidates]]
            rarest = candidates[
                np.argsort(doc_freqs[candidates], kind="stable")[
                    : 1 + len(candidates) // SHINGLES_PER_WITNESS
                ]
            ]
            is_remaining[rarest[doc_freqs[rarest] <= 2 * doc_freqs[rarest[:1]]]] = False
    return positions[(doc_freqs > 0) & ~is_remaining]


def classify_shingles_by_rarity(
    own: np.ndarray,
    n_holders: np.ndarray,
    search: PassageSearchConfig,
    detours: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return rare and common shingle masks. A similar span's source has a rare shingle or shares only common ones."""
    positions = select_witness_positions(own, n_holders, search, detours)
    is_known = n_holders > 0
    in_span = np.zeros(len(own), bool)
    is_rare = n_holders * RARE_AMONG <= n_holders[positions].max(initial=0)
    is_rare_witness = fast_isin(own, own[positions]) & is_rare
    for first, last in find_tight_candidate_spans(
        own, is_known & ~is_rare_witness, search, detours, detours
    ):
        in_span[first : last + 1] = is_known[first : last + 1]
    return is_rare_witness | in_span & is_rare, fast_isin(own, own[in_span & ~is_rare])


def get_preceding_shingles(
    source: np.ndarray, requested: np.ndarray, search: PassageSearchConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``requested`` shingles found in ``source`` and, for each, a row of its predecessors, nearest first."""
    is_requested = fast_isin(source, requested)
    is_first_seen = _indices_to_mask(
        np.unique(source, return_index=True)[1], len(source)
    )
    masked_shingles = np.where(
        is_first_seen, np.where(is_requested, source, BLANK), REPEATED
    )
    lookback_idx = np.flatnonzero(is_requested)[:, None] - 1 - np.arange(search.lead_in)
    return source[is_requested], np.where(
        lookback_idx >= 0, masked_shingles.take(lookback_idx, mode="clip"), BLANK
    )


def needed_shortcuts(
    own: np.ndarray,
    n_holders: np.ndarray,
    links: ShingleLinks,
    search: PassageSearchConfig,
) -> np.ndarray | None:
    """Return a mask of rare links, one of which a matching source must have, or None if frequent links may suffice.

    Applies to sources that share only shingles with nonzero ``n_holders``. Most candidates have the same gap between
    consecutive shared runs. If that gap is too long for a similar span, only the few with a shorter one can match.
    """
    is_common = n_holders > 0
    order = np.argsort(own)
    is_unique = _occurs_once(own)
    run_ids = np.cumsum(is_group_start(is_common))
    to_pos, from_pos = (
        order.take(own[order].searchsorted(endpoints), mode="clip")
        for endpoints in (links.shingle, links.earlier)
    )
    in_query = is_common[from_pos] & (own[from_pos] == links.earlier)
    is_repeated = links.earlier == REPEATED
    is_forward = in_query & is_unique[from_pos] & (from_pos < to_pos)
    enters_run = (
        (own[to_pos] == links.shingle)
        & (in_query | is_repeated)
        & ~(is_forward & (run_ids[from_pos] == run_ids[to_pos]))
    )
    is_frequent = enters_run & (
        links.n_holders * RARE_AMONG > n_holders[is_common].min(initial=np.inf)
    )
    detours, reentry_detours = np.full((2, len(own)), search.lead_in)
    np.minimum.at(detours, to_pos[is_frequent], links.between[is_frequent])
    np.minimum.at(
        reentry_detours,
        to_pos[is_frequent & ~is_forward],
        links.between[is_frequent & ~is_forward],
    )
    for cap in range(search.lead_in + 1):
        if not any(
            find_tight_candidate_spans(
                own,
                is_common,
                search,
                np.minimum(detours, cap),
                np.minimum(reentry_detours, cap),
            )
        ):
            return enters_run & (
                links.between
                < np.minimum(
                    np.where(is_forward, detours[to_pos], reentry_detours[to_pos]), cap
                )
            )
    return None


def compute_anchor_distances(
    source: np.ndarray, requested: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For each ``requested`` shingle in ``source``, return the anchor (their minimum hash) and the distance from it.

    The upper 32 bits of a distance count the intervening shingles that already occurred earlier in the text.
    """
    is_first_seen = _indices_to_mask(
        np.unique(source, return_index=True)[1], len(source)
    )
    positions = np.flatnonzero(fast_isin(source, requested))
    distances = positions + (np.cumsum(~is_first_seen)[positions] << 32)
    anchor = source[positions].argmin()
    return (
        np.full(len(positions), source[positions[anchor]]),
        distances - distances[anchor],
    )


def needed_misplacements(
    own: np.ndarray,
    n_holders: np.ndarray,
    links: ShingleLinks,
    search: PassageSearchConfig,
) -> np.ndarray | None:
    """Like ``needed_shortcuts``, but for anchor links. A shingle has at most one link per anchor.

    A source with no misplaced shingles has the same spacing as ``own``, so each shingle it lacks is a substitution.
    """
    is_common = n_holders > 0
    is_unique = _occurs_once(own)
    order = np.argsort(own)
    to_pos = order.take(own[order].searchsorted(links.shingle), mode="clip")
    in_query = is_common[to_pos] & (own[to_pos] == links.shingle)
    is_aligned = in_query & (links.earlier != MISPLACED)
    anchors, _ = np.unique(
        [links.earlier[is_aligned], (links.between - to_pos)[is_aligned]], axis=1
    )
    if not (is_unique[is_common].all() and _occurs_once(anchors).all()):
        return None
    surplus = _cumulative_surplus(is_common, ~is_common * (1 + is_unique), search)
    for shared in _split_at_wide_gaps(is_common, search):
        if len(
            _find_nondecreasing_spans(
                shared,
                surplus[shared] - (1 - search.similarity) - ROUNDING_TOLERANCE,
                surplus[shared],
                search,
            )[0]
        ):
            return None
    return in_query & ~is_aligned


def _occurs_once(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return ~fast_isin(
        values, sorted_values[1:][sorted_values[1:] == sorted_values[:-1]]
    )


def _split_at_wide_gaps(
    is_known: np.ndarray, search: PassageSearchConfig
) -> list[np.ndarray]:
    """Split the known positions at gaps of half a passage or more, keeping groups that span at least a passage."""
    positions = np.flatnonzero(is_known)
    if len(positions) < 2 or positions[-1] - positions[0] + 1 < search.width:
        return []
    groups = np.split(
        positions, np.flatnonzero(2 * (np.diff(positions) - 1) >= search.width) + 1
    )
    return [shared for shared in groups if shared[-1] - shared[0] + 1 >= search.width]


def _find_nondecreasing_spans(
    shared: np.ndarray,
    start_scores: np.ndarray,
    end_scores: np.ndarray,
    search: PassageSearchConfig,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the bounds of the longest span with no net score drop ending at each shared position, if wide enough."""
    firsts = np.append(shared, shared[-1] + 1)[
        np.searchsorted(-np.minimum.accumulate(start_scores), -end_scores)
    ]
    is_wide = shared - firsts + 1 >= search.width
    return firsts[is_wide], shared[is_wide]


def _compute_entry_costs(
    detours: np.ndarray, search: PassageSearchConfig
) -> np.ndarray:
    """Return the surplus penalty for entering a run at each position. Entering later costs one per skipped shingle."""
    positions = np.arange(len(detours) + 1)
    return (
        np.minimum.accumulate(
            (np.append(detours, 0) * search.similarity + positions)[::-1]
        )[::-1]
        - positions
    )[:-1]


def _cumulative_surplus(
    hits: np.ndarray, misses: np.ndarray, search: PassageSearchConfig
) -> np.ndarray:
    """Return a cumulative score that rises where the hit rate is above ``similarity`` and falls where it is below."""
    return (
        np.cumsum(hits) * (1 - search.similarity)
        - np.cumsum(misses) * search.similarity
    )


def _can_meet_threshold(
    first_surplus: np.ndarray, last_surplus: np.ndarray, search: PassageSearchConfig
) -> np.ndarray:
    # The difference excludes the first shingle's contribution to the surplus, so add it back.
    return last_surplus - first_surplus + 1 - search.similarity >= -ROUNDING_TOLERANCE


def _split_until_feasible(
    runs: SharedRuns,
    gaps: np.ndarray,
    lefts: np.ndarray,
    rights: np.ndarray,
    search: PassageSearchConfig,
) -> np.ndarray:
    """Split spans, given by their first and last run indices, until they have enough overlap to be worth scoring."""
    levels = []
    while len(lefts):
        is_wide = runs.are_wide(lefts, rights, search)
        is_feasible = _can_meet_threshold(
            runs.first_surplus[lefts], runs.last_surplus[rights], search
        ) | (lefts == rights)
        levels.append(
            np.array([lefts[is_wide & is_feasible], rights[is_wide & is_feasible]])
        )
        lefts, rights = _split_at_widest_gap(
            gaps, lefts[is_wide & ~is_feasible], rights[is_wide & ~is_feasible]
        )
    return np.concatenate(levels, axis=1)


def _split_at_widest_gap(
    gaps: np.ndarray, lefts: np.ndarray, rights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Split each span in two at its widest gap, choosing the middle one on ties."""
    rows, positions = _expand_ranges(lefts, rights)
    is_widest = (
        gaps[positions]
        == np.maximum.reduceat(gaps[positions], np.flatnonzero(is_group_start(rows)))[
            rows
        ]
    )
    counts = np.bincount(rows[is_widest])
    split_points = positions[is_widest][np.cumsum(counts) - counts + counts // 2]
    return _interleave(lefts, split_points + 1), _interleave(split_points, rights)


def _best_jaccard(span: np.ndarray, source: np.ndarray) -> float:
    """Return the Jaccard similarity to the source window, no longer than ``span``, with the most matching shingles."""
    hits = fast_isin(source, span)
    length = min(len(span), len(source))
    start = int(sliding_sums(hits, length).argmax())
    shared = start + np.flatnonzero(hits[start : start + length])
    span_set = set(span.tolist())
    source_set = set(source[shared[0] : shared[-1] + 1].tolist())
    return len(span_set & source_set) / len(span_set | source_set)


def _best_jaccard_batch(
    own: np.ndarray,
    starts: np.ndarray,
    stops: np.ndarray,
    source: np.ndarray,
    source_starts: np.ndarray,
    source_stops: np.ndarray,
) -> np.ndarray:
    """Compute ``_best_jaccard`` for each ``own[start:stop]`` and its ``source[source_start:source_stop]``."""
    (rows, positions), (source_rows, source_positions) = _expand_ranges(
        starts, stops
    ), _expand_ranges(source_starts, source_stops)
    key_ids, source_key_ids, n_keys = _factorize_keys(
        _hash_row_shingles(own[positions], rows),
        _hash_row_shingles(source[source_positions], source_rows),
    )
    in_span = _indices_to_mask(key_ids, n_keys)
    hits = in_span[source_key_ids]
    sizes = source_stops - source_starts
    hits_before = np.append(0, np.cumsum(hits))
    lengths = np.minimum(stops - starts, sizes)
    ends = np.cumsum(sizes)
    window_rows, window_starts = _expand_ranges(ends - sizes, ends - lengths + 1)
    # Rank windows by hit count, breaking ties by position.
    ranks = (
        hits_before[window_starts] - hits_before[window_starts + lengths[window_rows]]
    ) * len(hits) + window_starts
    best_starts = np.minimum.reduceat(
        ranks, window_rows.searchsorted(np.arange(len(starts)))
    ) % len(hits)
    hit_positions = np.flatnonzero(hits)
    _, window_positions = _expand_ranges(
        hit_positions[hits_before[best_starts]],
        hit_positions[hits_before[best_starts + lengths] - 1] + 1,
    )
    in_window = _indices_to_mask(source_key_ids[window_positions], n_keys)
    row_by_key = np.empty(n_keys, np.int64)
    row_by_key[key_ids], row_by_key[source_key_ids] = rows, source_rows
    return np.bincount(row_by_key[in_span & in_window]) / np.bincount(
        row_by_key[in_span | in_window]
    )


def _hash_row_shingles(shingles: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Hash each (row, shingle) pair into a composite key."""
    return shingles + rows.view(np.uint64) * GOLDEN_RATIO_64


def _bitmap_prefilter(keys: np.ndarray, lookup_keys: np.ndarray) -> np.ndarray:
    """Return the indices of all keys in ``lookup_keys``, plus a few false positives. Uses a bitmap to avoid a sort."""
    mask = (16 << len(lookup_keys).bit_length()) - 1
    return np.flatnonzero(
        _indices_to_mask(lookup_keys.view(np.int64) & mask, mask + 1)[
            keys.view(np.int64) & mask
        ]
    )


def _factorize_keys(
    own: np.ndarray, source: np.ndarray
) -> tuple[np.ndarray, np.ndarray, int]:
    """Encode both key arrays with shared integer IDs, and return them with the number of distinct keys."""
    keys = np.concatenate([own, source])
    order = argsort_hashes(keys)
    key_ids = np.empty(len(keys), np.int64)
    is_new_key = is_group_start(keys[order])
    key_ids[order] = np.cumsum(is_new_key) - 1
    return key_ids[: len(own)], key_ids[len(own) :], np.count_nonzero(is_new_key)


def _group_bounds(is_start: np.ndarray) -> np.ndarray:
    """Return the first and last index of each group as two rows."""
    return np.array([np.flatnonzero(is_start), np.flatnonzero(np.roll(is_start, -1))])


def _indices_to_mask(indices: np.ndarray, length: int) -> np.ndarray:
    mask = np.zeros(length, bool)
    mask[indices] = True
    return mask


def _expand_ranges(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand ``[start, stop)`` ranges into parallel arrays of range indices and positions."""
    rows = np.repeat(np.arange(len(starts)), stops - starts)
    return rows, np.arange(len(rows)) + (stops - np.cumsum(stops - starts))[rows]


def _interleave(even: np.ndarray, odd: np.ndarray) -> np.ndarray:
    interleaved = np.empty(2 * len(even), even.dtype)
    interleaved[::2], interleaved[1::2] = even, odd
    return interleaved


def _merge_bounds(bounds: list[np.ndarray]) -> np.ndarray:
    sorted_bounds = np.sort(np.concatenate(bounds))
    return sorted_bounds[np.diff(sorted_bounds, prepend=-1) != 0]
