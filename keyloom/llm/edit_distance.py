"""Banded bit-parallel edit distance, based on Myers and Hyyrö."""

from __future__ import annotations


def is_within_edit_distance(a: str, b: str, max_distance: int) -> bool:
    """Return whether the Levenshtein distance between ``a`` and ``b``, in code points, is at most ``max_distance``.

    Only a band of ``2 * max_distance + 1`` diagonals around the main diagonal is computed. Each column of the band is
    encoded as bit vectors of deltas, and the band shifts down one row for each character of ``b``.
    """
    if abs(len(a) - len(b)) > max_distance:
        return False
    prefix_length = _common_prefix_length(a, b)
    a = a[prefix_length:][::-1]
    b = b[prefix_length:][::-1]
    prefix_length = _common_prefix_length(a, b)
    a, b = a[prefix_length:], b[prefix_length:]
    if max(len(a), len(b)) <= max_distance:
        return True

    # In column j, bit k represents row j + k - max_distance. Rows above the first have a delta of -1 and never match.
    band_width = 2 * max_distance + 1
    band_mask = (1 << band_width) - 1
    last_row_bit = 1 << (band_width - 1)
    vertical_neg = (1 << max_distance) - 1
    vertical_pos = band_mask & ~vertical_neg
    # Character -> (bitmask of the rows where it occurs in `a`, column at which the mask was last aligned).
    char_masks: dict[str, tuple[int, int]] = {}
    final_diagonal_bit = 1 << (len(a) - len(b) + max_distance)
    distance = abs(len(a) - len(b))
    for column in range(-max_distance, len(b)):
        if column + max_distance < len(a):
            mask, mask_column = char_masks.get(a[column + max_distance], (0, column))
            char_masks[a[column + max_distance]] = (
                mask >> (column - mask_column) | last_row_bit,
                column,
            )
        if column < 0:
            continue
        mask, mask_column = char_masks.get(b[column], (0, column))
        matches = mask >> (column - mask_column)
        diagonal_zero = (
            (((matches & vertical_pos) + vertical_pos) ^ vertical_pos)
            | matches
            | vertical_neg
        ) & band_mask
        if not diagonal_zero & final_diagonal_bit:
            distance += 1
            if distance > max_distance:
                return False
        horizontal_pos = vertical_neg | ~(diagonal_zero | vertical_pos)
        horizontal_neg = diagonal_zero & vertical_pos
        vertical_pos = (
            horizontal_neg | ~(diagonal_zero >> 1 | horizontal_pos)
        ) & band_mask
        vertical_neg = diagonal_zero >> 1 & horizontal_pos
    return True


def _common_prefix_length(a: str, b: str) -> int:
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (
            (middle, high) if a[low:middle] == b[low:middle] else (low, middle - 1)
        )
    return low
