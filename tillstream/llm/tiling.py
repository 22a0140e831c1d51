"""Greedy string tiling of two token sequences using Karp-Rabin rolling hashes."""

from collections import defaultdict, deque
from collections.abc import Iterator, Mapping, Sequence

_MODULUS = (1 << 61) - 1
_BASE = 1_000_003


def greedy_tiles(
    pattern: Sequence[int], text: Mapping[int, int], min_tile: int
) -> list[tuple[int, int, int]]:
    """Return ``(pattern_start, text_start, length)`` for each tile, sorted by pattern position.

    ``text`` maps ascending positions to tokens and may have gaps, which tiles never span. The
    longest unmarked match is marked first. Ties go to the earliest position in the pattern, then
    in the text.
    """
    unmarked_pattern = dict(enumerate(pattern))
    unmarked_text = dict(text)
    tiles = []
    length = len(pattern) + 1
    while length := _longest_match_length(
        unmarked_pattern, unmarked_text, min_tile, length - 1
    ):
        tiles += _mark_tiles(unmarked_pattern, unmarked_text, length)
    return sorted(tiles)


def _rolling_hashes(
    tokens: Mapping[int, int], length: int
) -> Iterator[tuple[int, int]]:
    """Yield ``(hash, start)`` for each window of ``length`` tokens at consecutive positions."""
    base_power = pow(_BASE, length, _MODULUS)
    window_hash = run_length = 0
    for position, token in tokens.items():
        if position - 1 not in tokens:
            window_hash = run_length = 0
        run_length += 1
        outgoing_term = (
            tokens[position - length] * base_power if run_length > length else 0
        )
        window_hash = (window_hash * _BASE + token - outgoing_term) % _MODULUS
        if run_length >= length:
            yield window_hash, position - length + 1


def _longest_match_length(
    pattern: Mapping[int, int], text: Mapping[int, int], low: int, high: int
) -> int:
    """Binary search ``[low, high]`` for the longest window with a shared hash, or return 0."""
    best_length = 0
    high = length = min(high, len(pattern), len(text))
    while low <= high:
        pattern_hashes = dict(_rolling_hashes(pattern, length))
        if any(
            window_hash in pattern_hashes
            for window_hash, _ in _rolling_hashes(text, length)
        ):
            best_length, low = length, length + 1
        else:
            high = length - 1
        length = (low + high) // 2
    return best_length


def _mark_tiles(
    pattern: dict[int, int], text: dict[int, int], length: int
) -> list[tuple[int, int, int]]:
    """Return the tiles of the given length and remove their tokens from both inputs in place.

    Matches are verified token by token to rule out hash collisions.
    """

    def is_unmarked(tokens: Mapping[int, int], start: int) -> bool:
        # Earlier tiles are at least as long, so any overlap must include an endpoint.
        return start in tokens and start + length - 1 in tokens

    starts_by_hash = defaultdict(deque)
    for window_hash, start in _rolling_hashes(text, length):
        starts_by_hash[window_hash].append(start)
    tiles = []
    for window_hash, pattern_start in list(_rolling_hashes(pattern, length)):
        candidates = starts_by_hash[window_hash]
        while candidates and is_unmarked(pattern, pattern_start):
            text_start = candidates.popleft()
            if is_unmarked(text, text_start) and all(
                pattern[pattern_start + i] == text[text_start + i]
                for i in range(length)
            ):
                tiles.append((pattern_start, text_start, length))
                for i in range(length):
                    del pattern[pattern_start + i], text[text_start + i]
    return tiles
