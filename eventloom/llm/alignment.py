"""Local alignment of two word sequences (Smith and Waterman, 1981)."""

from typing import NamedTuple

import numpy as np

MATCH_SCORE = 2
MISMATCH_SCORE = -1
GAP_SCORE = -1


class Alignment(NamedTuple):
    """The best alignment score and its span in the passage. `end` is exclusive."""

    points: int
    start: int
    end: int


def align(item: np.ndarray, passage: np.ndarray) -> Alignment:
    """Return the best local alignment between `item` and `passage`.

    Only one row of the scoring matrix is kept in memory. Each cell is encoded as
    `score * width + start_column`, so taking maxima also propagates the alignment's start. Gaps
    within a row are computed with a cumulative maximum, which avoids a loop over the passage.
    """
    width = len(passage) + 1
    zero_score_row = np.arange(width)
    gap_offsets = -GAP_SCORE * width * zero_score_row
    row = zero_score_row.copy()
    best = Alignment(0, 0, 0)
    for word in item:
        diagonal = row[:-1] + np.where(
            passage == word, MATCH_SCORE * width, MISMATCH_SCORE * width
        )
        row[1:] = np.maximum(diagonal, row[1:] + GAP_SCORE * width)
        row = (
            np.maximum.accumulate(np.maximum(row, zero_score_row) + gap_offsets)
            - gap_offsets
        )
        end = int(row.argmax())
        score, start = divmod(int(row[end]), width)
        if score > best.points:
            best = Alignment(score, start, end)
    return best
