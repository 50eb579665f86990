"""Find passages shared by two word sequences using seed-chain-extend alignment.

Anchors whose positions increase in both the target and the source are chained, and each chain is
then aligned word by word.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import islice, product
from typing import NamedTuple


@dataclass(frozen=True)
class PassageRules:
    """Passage thresholds: at least ``min_words`` words, at most one edit per ``words_per_edit``.

    A chain scores one point per anchor word, minus ``gap_cost`` for each word between anchors in
    either sequence. Anchors more than ``max_gap`` words apart are never linked.
    """

    min_words: int = 50
    words_per_edit: int = 5
    gap_cost: float = 0.1
    max_gap: int = 64

    def __post_init__(self) -> None:
        if self.min_words < 1 or self.words_per_edit < 2:
            raise ValueError("a passage must have words, and more of them than edits")

    @cached_property
    def seed_words(self) -> int:
        """Length of the exact match guaranteed in every passage, regardless of edit positions."""
        lengths = range(self.min_words, self.min_words + self.words_per_edit)
        return min(length // (length // self.words_per_edit + 1) for length in lengths)

    @property
    def shortest_source(self) -> int:
        """Minimum number of source words in a passage, reached when all edits are insertions."""
        return self.min_words - self.min_words // self.words_per_edit

    @property
    def least_cover(self) -> int:
        """Minimum number of passage words covered by exact seeds, barring adversarial edits."""
        return 2 * self.min_words // 5

    @property
    def reach(self) -> int:
        """Number of context words aligned before and after a chain."""
        return 2 * self.min_words + self.max_gap


class Anchor(NamedTuple):
    """A run of matching seeds, given by its target start, source start and length in words."""

    target: int
    source: int
    words: int


class Passage(NamedTuple):
    """Aligned half-open word ranges in the target and the source, with their edit count."""

    start: int
    end: int
    source_start: int
    source_end: int
    edits: int


def merge_anchors(anchors: Sequence[Anchor]) -> list[Anchor]:
    """Merge overlapping or adjacent anchors on the same diagonal.

    Anchors whose target range is contained in another anchor's are then dropped.
    """
    merged: list[Anchor] = []
    for anchor in sorted(anchors, key=lambda a: (a.source - a.target, a.target)):
        last = merged[-1] if merged else None
        if (
            last
            and 0
            <= anchor.target - last.target
            == anchor.source - last.source
            <= last.words
        ):
            length = max(last.words, anchor.target - last.target + anchor.words)
            merged[-1] = Anchor(last.target, last.source, length)
        else:
            merged.append(anchor)
    maximal_anchors, max_end = [], 0
    for anchor in sorted(merged, key=lambda a: (a.target, -a.words)):
        if anchor.target + anchor.words > max_end:
            maximal_anchors.append(anchor)
            max_end = anchor.target + anchor.words
    return maximal_anchors


def chain_anchors(anchors: Sequence[Anchor], rules: PassageRules) -> list[list[Anchor]]:
    """Partition anchors into collinear chains, highest score first.

    The gap cost separates into one term per endpoint, so an anchor's best predecessor is a prefix
    maximum over source positions. A Fenwick tree finds it in logarithmic time.
    """
    # Break ties by descending source position so anchors at the same target position never chain.
    anchors = sorted(anchors, key=lambda anchor: (anchor.target, -anchor.source))
    source_positions = sorted({anchor.source for anchor in anchors})
    sentinel = (0.0, -1)
    tree = [sentinel] * (len(source_positions) + 1)
    scores, predecessors = [], []
    for index, (target, source, length) in enumerate(anchors):
        rank = bisect_left(source_positions, source)
        penalty = rules.gap_cost * (target + source)
        best, node = sentinel, rank
        while node:
            best = max(best, tree[node])
            node &= node - 1
        scores.append(length + max(best[0] - penalty, 0))
        predecessors.append(best[1] if best[0] > penalty else -1)
        entry = (scores[-1] + penalty + 2 * length * rules.gap_cost, index)
        node = rank + 1
        while node < len(tree) and tree[node] < entry:
            tree[node] = entry
            node += node & -node

    chains, unused = [], set(range(len(anchors)))
    for index in sorted(unused, key=scores.__getitem__, reverse=True):
        chain: list[Anchor] = []
        while index in unused and not (
            chain and _gap(anchors[index], chain[-1]) > rules.max_gap
        ):
            unused.remove(index)
            chain.append(anchors[index])
            index = predecessors[index]
        if chain:
            chains.append(chain[::-1])
    return chains


def _gap(anchor: Anchor, successor: Anchor) -> int:
    return (
        max(successor.target - anchor.target, successor.source - anchor.source)
        - anchor.words
    )


def _common_prefix_length(
    target: Sequence, source: Sequence, pos: int, source_pos: int
) -> int:
    """Count the consecutive matching words starting at the given positions."""
    length = 0
    limit = min(len(target) - pos, len(source) - source_pos)
    while length < limit and target[pos + length] == source[source_pos + length]:
        length += 1
    return length


def _wavefronts(target: Sequence, source: Sequence) -> Iterator[dict[int, int]]:
    """Yield the furthest target offset per diagonal (source - target) for 0, 1, 2, ... edits."""
    size, source_size = len(target), len(source)
    front = {0: _common_prefix_length(target, source, 0, 0)}
    unreachable = -2
    while front:
        yield front
        diagonals = range(min(front) - 1, max(front) + 2)
        get_offset = front.get
        front = {}
        below = current = unreachable
        for d in diagonals:
            above = get_offset(d + 1, unreachable)
            limit = size if size + d < source_size else source_size - d
            pos = below if below <= limit else unreachable
            if pos <= current < limit:
                pos = current + 1
            if pos <= above < limit:
                pos = above + 1
            if pos >= 0:
                while pos < limit and target[pos] == source[pos + d]:
                    pos += 1
                front[d] = pos
            below, current = current, above


def edit_distance(target: Sequence, source: Sequence, max_edits: int) -> int | None:
    """Return the Levenshtein distance between the sequences, or None if above ``max_edits``."""
    for edits, front in enumerate(islice(_wavefronts(target, source), max_edits + 1)):
        if front.get(len(source) - len(target)) == len(target):
            return edits
    return None


def _longest_overlapping_prefix(target: list, source: list) -> list:
    """Return the longest target prefix with at least half its words in the source, in any order.

    The prefix must end on a shared word.
    """
    remaining_counts = Counter(source)
    n_shared = 0
    length = 0
    for pos, word in enumerate(target, 1):
        if remaining_counts.get(word):
            remaining_counts[word] -= 1
            n_shared += 1
            if 2 * n_shared >= pos:
                length = pos
    return target[:length]


def _find_extensions(
    target: list, source: list, rules: PassageRules
) -> list[tuple[int, int, int]]:
    """Return candidate endpoints of a prefix alignment as (target length, source length, edits).

    Each endpoint is on a matching word, and at least half the words since the previous one match.
    """
    target, ends, best_score = (
        _longest_overlapping_prefix(target, source),
        [(0, 0, 0)],
        0,
    )
    for edits, front in enumerate(_wavefronts(target, source)):
        min_pos = max(1, ends[-1][0] + 2 * (edits - ends[-1][2]))
        candidates = [
            (pos, pos + d, edits)
            for d, pos in front.items()
            if pos >= min_pos and pos + d > 0 and target[pos - 1] == source[pos + d - 1]
        ]
        if candidates:
            ends.append(max(candidates))
        score = max(front.values()) - edits * rules.words_per_edit
        best_score = max(best_score, score)
        if min_pos >= len(target) or score + rules.max_gap < best_score:
            break
    return ends


def _alignment_score(passage: Passage) -> tuple[float, int]:
    """Score a passage by approximate matches minus edits, breaking ties by fewer edits."""
    length = (
        passage.end - passage.start + passage.source_end - passage.source_start
    ) / 2
    return length - 2 * passage.edits, -passage.edits


def _extend_passage(
    target: list, source: list, core: Passage, rules: PassageRules
) -> Passage | None:
    """Return the best extension of ``core`` that meets the length and edit thresholds, or None."""
    start, end, source_start, source_end, edits = core
    spans = ((target, start, end), (source, source_start, source_end))
    before = (words[max(0, pos - rules.reach) : pos][::-1] for words, pos, _ in spans)
    after = (words[pos : pos + rules.reach] for words, _, pos in spans)
    extensions = product(
        _find_extensions(*before, rules), _find_extensions(*after, rules)
    )
    candidates = []
    for (left, source_left, left_edits), (
        right,
        source_right,
        right_edits,
    ) in extensions:
        total_edits = left_edits + edits + right_edits
        if left + end - start + right >= max(
            rules.min_words, total_edits * rules.words_per_edit
        ):
            source_range = source_start - source_left, source_end + source_right
            candidates.append(
                Passage(start - left, end + right, *source_range, total_edits)
            )
    return max(candidates, key=_alignment_score, default=None)


def _find_exact_blocks(
    target: list, source: list, chain: Sequence[Anchor]
) -> Iterator[Passage]:
    """Extend each anchor in both directions to a maximal exact match."""
    block = Passage(0, 0, 0, 0, 0)
    reversed_seqs = (target[::-1], source[::-1])
    for pos, source_pos, _ in chain:
        if pos >= block.end or source_pos - pos != block.source_end - block.end:
            left = _common_prefix_length(
                *reversed_seqs, len(target) - pos, len(source) - source_pos
            )
            right = _common_prefix_length(target, source, pos, source_pos)
            block = Passage(
                pos - left, pos + right, source_pos - left, source_pos + right, 0
            )
            yield block


def _bridge_gap(
    target: list, source: list, passage: Passage, block: Passage, words_per_edit: int
) -> Passage | None:
    """Extend ``passage`` through ``block`` if the gap fits both edit budgets; else return None."""
    overlap = max(0, passage.end - block.start, passage.source_end - block.source_start)
    n_added = block.end - block.start - overlap
    if n_added <= 0:
        return None
    gap = target[passage.end : block.start + overlap]
    source_gap = source[passage.source_end : block.source_start + overlap]
    slack = passage.end - passage.start - passage.edits * words_per_edit
    edits = edit_distance(
        gap, source_gap, (len(gap) + min(slack, n_added)) // words_per_edit
    )
    if edits is None:
        return None
    return passage._replace(
        end=block.end, source_end=block.source_end, edits=passage.edits + edits
    )


def _build_core_alignments(
    target: list, source: list, chain: Sequence[Anchor], rules: PassageRules
) -> list[Passage]:
    """Merge a chain's exact-match blocks across gaps where the edit budget allows."""
    cores: list[Passage] = []
    for block in _find_exact_blocks(target, source, chain):
        if cores and (
            merged := _bridge_gap(
                target, source, cores[-1], block, rules.words_per_edit
            )
        ):
            cores[-1] = merged
        else:
            cores.append(block)
    return cores


def align_chains(
    target: list, source: list, chains: Sequence[Sequence[Anchor]], rules: PassageRules
) -> list[Passage]:
    """Align chains into passages by merging exact matches across gaps and extending both ends."""
    passages: list[Passage] = []
    for chain in chains:
        for core in _build_core_alignments(target, source, chain, rules):
            is_covered = any(
                prev.start <= core.start and core.end <= prev.end for prev in passages
            )
            if not is_covered and (
                passage := _extend_passage(target, source, core, rules)
            ):
                passages.append(passage)
    return passages
