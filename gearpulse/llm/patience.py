"""Patience diff: align two sequences using lines that occur exactly once in each as anchors."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Hashable, Iterable, Sequence
from operator import itemgetter

Match = tuple[int, int]


class IndexedLines(list):
    """A list of lines with a position index, which avoids a full scan during alignment."""

    def __init__(self, lines: Iterable[Hashable]) -> None:
        super().__init__(lines)
        self._places: dict[Hashable, list[int]] = {}
        for i, line in enumerate(self):
            self._places.setdefault(line, []).append(i)

    def only_place(self, line: Hashable, span: range) -> int | None:
        """Return the position of ``line`` if it occurs exactly once in ``span``, else ``None``."""
        positions = self._places.get(line, ())
        first = bisect_left(positions, span.start)
        return (
            positions[first]
            if bisect_left(positions, span.stop, first) == first + 1
            else None
        )


def find_common_blocks(
    old: Sequence[Hashable], new: Sequence[Hashable]
) -> list[tuple[int, int, int]]:
    """Return the maximal aligned blocks, in order, as ``(old_start, new_start, length)`` tuples.

    If the longer sequence is passed as ``IndexedLines``, the cost depends only on the shorter one.
    """
    indexed = (
        seq if isinstance(seq, IndexedLines) else IndexedLines(seq)
        for seq in (old, new)
    )
    blocks: list[list[int]] = []
    previous = None
    for old_pos, new_pos in sorted(_find_matches(*indexed)):
        if previous == (old_pos - 1, new_pos - 1):
            blocks[-1][2] += 1
        else:
            blocks.append([old_pos, new_pos, 1])
        previous = (old_pos, new_pos)
    return [tuple(block) for block in blocks]


def _find_matches(old: IndexedLines, new: IndexedLines) -> list[Match]:
    """Match in-order unique lines, or else the common prefix and suffix, and repeat in each gap."""
    matches: list[Match] = []
    gaps = [(range(len(old)), range(len(new)))]
    while gaps:
        old_span, new_span = gaps.pop()
        unique = _find_unique_matches(old, new, old_span, new_span)
        anchors = _longest_increasing_subsequence(unique) or _match_prefix_and_suffix(
            old, new, old_span, new_span
        )
        if not anchors:
            continue
        matches += anchors
        bounds = [
            (old_span.start - 1, new_span.start - 1),
            *anchors,
            (old_span.stop, new_span.stop),
        ]
        for (old_from, new_from), (old_to, new_to) in zip(bounds, bounds[1:]):
            if old_from + 1 < old_to and new_from + 1 < new_to:
                gaps.append((range(old_from + 1, old_to), range(new_from + 1, new_to)))
    return matches


def _find_unique_matches(
    old: IndexedLines, new: IndexedLines, old_span: range, new_span: range
) -> list[Match]:
    """Return position pairs for lines unique in both spans, sorted by position in ``new``."""
    lines, span = (old, old_span) if len(old_span) < len(new_span) else (new, new_span)
    positions = (
        (old.only_place(lines[i], old_span), new.only_place(lines[i], new_span))
        for i in span
    )
    return sorted(
        (match for match in positions if None not in match), key=itemgetter(1)
    )


def _longest_increasing_subsequence(matches: list[Match]) -> list[Match]:
    """Return the longest subsequence with increasing ``old`` positions, using patience sorting."""
    pile_tops: list[Match] = []
    predecessors: dict[Match, Match | None] = {}
    for match in matches:
        pile = bisect_left(pile_tops, match)
        predecessors[match] = pile_tops[pile - 1] if pile else None
        pile_tops[pile : pile + 1] = [match]
    subsequence = pile_tops[-1:]
    while subsequence and (previous := predecessors[subsequence[-1]]):
        subsequence.append(previous)
    return subsequence[::-1]


def _match_prefix_and_suffix(
    old: Sequence[Hashable], new: Sequence[Hashable], old_span: range, new_span: range
) -> list[Match]:
    def match_prefix(old_indices: range, new_indices: range) -> list[Match]:
        pairs = enumerate(zip(old_indices, new_indices))
        length = next((n for n, (i, j) in pairs if old[i] != new[j]), len(old_indices))
        return list(zip(old_indices[:length], new_indices))

    prefix = match_prefix(old_span, new_span)
    return (
        prefix
        + match_prefix(old_span[len(prefix) :][::-1], new_span[len(prefix) :][::-1])[
            ::-1
        ]
    )
