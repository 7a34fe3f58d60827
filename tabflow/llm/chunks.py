"""Content-defined chunks: a gear rolling hash decides where a text is cut.

Whether a cut lies at some place depends on the characters just before it, so a passage
is cut alike wherever it stands, and an insertion moves only the cuts next to it.
"""

from __future__ import annotations

import numpy as np

#: One pseudo-random number per code point modulo 65,536.
GEAR = np.random.Generator(np.random.PCG64(2024)).integers(0, 1 << 32, 1 << 16, np.uint32)


def gear_hash(codes: np.ndarray) -> np.ndarray:
    """The rolling hash after each character, over the 16 characters before and including it."""
    rolled = GEAR[codes & 0xFFFF]
    for width in (1, 2, 4, 8):
        rolled[width:] = rolled[width:] + (rolled[:-width] << np.uint32(width))
    return rolled


def cut_points(codes: np.ndarray, word_bits: int, letter_bits: int, least: int, most: int) -> list[int]:
    """Where the chunks of a text end, its own end included.

    One in ``2 ** word_bits`` word starts is a cut, and one in ``2 ** letter_bits`` other
    places, for texts without blanks.  Chunks have ``least`` to ``most`` characters; only a
    text's last one may be shorter.
    """
    if not len(codes):
        return []
    rolled = gear_hash(codes)
    masks = np.where(codes <= 32, np.uint32((1 << word_bits) - 1), np.uint32((1 << letter_bits) - 1))
    # The upper half of the hash has seen all 16 characters.
    places = np.flatnonzero(((rolled >> np.uint32(16)) & masks) == 0) + 1
    cuts, last = [], 0
    for place in [*places.tolist(), len(codes)]:
        while place - last > most:
            last += most
            cuts.append(last)
        if place - last >= least:
            last = place
            cuts.append(last)
    if last < len(codes):
        cuts.append(len(codes))
    return cuts
