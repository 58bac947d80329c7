"""Vectorised word and word-window hashes of whole texts.

Words are the runs between the ASCII white-space bytes (space, tab, line feed,
vertical tab, form feed, carriage return).  A word hash is a polynomial over
its UTF-8 bytes, read off a running sum over a whole block of texts, so no
Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Texts are hashed in blocks of about this many bytes; a longer text is a block of its own.
BLOCK_BYTES = 2 << 20

_BASE = 0x9E3779B97F4A7C15
_MULTIPLIER = np.uint64(_BASE)
_SHIFT = np.uint64(32)
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value (a bijection)."""
    factor = np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> _SHIFT)) * factor
    x = (x ^ (x >> _SHIFT)) * factor
    return x ^ (x >> _SHIFT)


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * _MULTIPLIER)


def _powers(base: int, size: int) -> np.ndarray:
    """The first ``size`` powers of ``base`` modulo 2**64."""
    return np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(size - 1, base, np.uint64)]))


#: A power is the product of one for its place in a row of this many and one for the row, so no long table stays in memory.
_ROW = 4096
_INVERSE = pow(_BASE, -1, 1 << 64)
_ROW_POWERS, _ROW_INVERSES = _powers(_BASE, _ROW), _powers(_INVERSE, _ROW)


def text_blocks(column: pa.Array, lower: bool = True) -> Iterator[tuple[int, list[bytes]]]:
    """Split a text column into blocks: the first row's position and the UTF-8 texts (NULL: empty).

    With ``lower``, the letters A to Z are lower-cased.
    """
    start, size, block = 0, 0, []
    for row, value in enumerate(column.cast(pa.large_binary())):
        text = value.as_py() or b""
        text = text.lower() if lower else text
        if block and size + len(text) > BLOCK_BYTES:
            yield start, block
            start, size, block = row, 0, []
        block.append(text)
        size += len(text)
    if block:
        yield start, block


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of ``texts`` in order, and where each text's words begin (one more entry than texts)."""
    data = np.frombuffer(b"\n" + b"\n".join(texts) + b"\n", np.uint8)
    space = _SPACE[data]
    begin = np.flatnonzero(space[:-1] & ~space[1:]) + 1
    end = np.flatnonzero(~space[:-1] & space[1:]) + 1
    rows = len(data) // _ROW + 1
    terms = (_powers(pow(_BASE, _ROW, 1 << 64), rows)[:, None] * _ROW_POWERS).reshape(-1)[: len(data)]
    terms *= _BYTE_CODES[data]
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(terms, out=total[1:])
    inverse = _powers(pow(_INVERSE, _ROW, 1 << 64), rows)[begin // _ROW] * _ROW_INVERSES[begin % _ROW]
    hashes = mix((total[end] - total[begin]) * inverse)
    starts = np.cumsum([1] + [len(text) + 1 for text in texts])
    return hashes, np.searchsorted(begin, starts)


def window_hashes(hashes: np.ndarray, words: int) -> np.ndarray:
    """Hash of the ``words`` consecutive word hashes that start at each position."""
    size = max(0, len(hashes) - words + 1)
    out = mix(hashes[:size] + np.uint64(words))
    for step in range(1, words):
        out = mix(out * _MULTIPLIER + hashes[step : size + step])
    return out


def repeated_words(hashes: np.ndarray, words: int) -> int:
    """Words that lie in a window of ``words`` words found twice or more, its first place included."""
    windows = window_hashes(hashes, words)
    order = np.argsort(windows)
    same = windows[order[1:]] == windows[order[:-1]]
    if not same.any():
        return 0
    covered = np.zeros(len(hashes), bool)
    again = np.concatenate([order[1:][same], order[:-1][same]])
    for step in range(words):
        covered[again + step] = True
    return int(covered.sum())


def shingle_sets(texts: list[bytes], words: int) -> list[np.ndarray]:
    """The sorted distinct word windows of each text.

    A text with fewer words has its whole sequence as the one window; a text
    without words has none.
    """
    hashes, bounds = word_hashes(texts)
    windows = window_hashes(hashes, words)
    sets = []
    for low, high in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if high - low >= words:
            sets.append(np.unique(windows[low : high - words + 1]))
        else:
            sets.append(window_hashes(hashes[low:high], high - low) if high > low else hashes[:0])
    return sets
