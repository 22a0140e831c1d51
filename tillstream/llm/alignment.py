"""Banded Smith-Waterman local alignment of two token sequences."""

import numpy as np

MATCH_SCORE = 2
MISMATCH_SCORE = -1
GAP_SCORE = -1


def banded_alignment(
    pattern: np.ndarray, text: np.ndarray, diagonal: int, band: int
) -> tuple[int, dict[int, int]]:
    """Return the best score and a mapping from matched pattern positions to text positions.

    Pattern token ``i`` can match text tokens within ``band`` positions of ``i + diagonal``, so the
    cost is independent of the text length. Ties go to the alignment that ends first.
    """
    offsets = np.arange(2 * band + 1)
    positions = np.arange(len(pattern))[:, None] + diagonal - band + offsets
    is_match = (text.take(positions, mode="clip") == pattern[:, None]) & (
        positions >= 0
    )
    pair_scores = np.where(
        is_match & (positions < len(text)), MATCH_SCORE, MISMATCH_SCORE
    )

    # Each column stores one diagonal. The extra last column is zero padding for out-of-band cells.
    scores = np.zeros((len(pattern) + 1, len(offsets) + 1), np.int64)
    gap_penalties = GAP_SCORE * offsets
    for row, row_pair_scores in enumerate(pair_scores):
        candidates = np.maximum(
            np.maximum(scores[row, :-1] + row_pair_scores, scores[row, 1:] + GAP_SCORE),
            0,
        )
        scores[row + 1, :-1] = (
            np.maximum.accumulate(candidates - gap_penalties) + gap_penalties
        )

    row, column = divmod(int(scores.argmax()), scores.shape[1])
    best_score, matches = int(scores[row, column]), {}
    while score := scores[row, column]:
        if score == scores[row - 1, column] + pair_scores[row - 1, column]:
            row -= 1
            if pair_scores[row, column] == MATCH_SCORE:
                matches[row] = int(positions[row, column])
        elif score == scores[row - 1, column + 1] + GAP_SCORE:
            row, column = row - 1, column + 1
        else:
            column -= 1
    return best_score, matches
