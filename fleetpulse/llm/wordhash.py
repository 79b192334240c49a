"""Words of whole text columns as 64-bit hashes, computed on Arrow buffers without a Python loop.

A column's UTF-8 bytes lie in one buffer. A word is a maximal run of bytes of a given class, so
word bounds are found by comparing neighbouring bytes, and a word's hash is a difference of prefix
sums ``sum(byte[i] * B**i)``, shifted back to position 0 by the inverse power of ``B``.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15 | 1
BASE_INVERSE = pow(BASE, -1, 1 << 64)
SLICE_BYTES = 2 << 20
SLICE_ROWS = 50_000

_BYTES = np.arange(256)
NOT_SPACE = ~((_BYTES == 0x20) | ((_BYTES >= 0x09) & (_BYTES <= 0x0D)))
"""Bytes of words that end at ASCII white space."""
LETTER_OR_DIGIT = (
    ((_BYTES >= 0x30) & (_BYTES <= 0x39))
    | ((_BYTES >= 0x41) & (_BYTES <= 0x5A))
    | ((_BYTES >= 0x61) & (_BYTES <= 0x7A))
    | (_BYTES >= 0x80)
)
"""Bytes of words made of ASCII letters and digits and of all characters beyond ASCII."""
_LOWER = np.where((_BYTES >= 0x41) & (_BYTES <= 0x5A), _BYTES + 32, _BYTES).astype(np.uint64) + 1


class Words(NamedTuple):
    """Words of several texts in order: their hashes, and where each text's words begin
    (one more entry than texts)."""

    hashes: np.ndarray
    starts: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values over the whole range (a bijection)."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def text_slices(column: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Cut a string column into runs of rows of about ``most`` bytes (a longer text stands alone)
    and at most :data:`SLICE_ROWS` rows, with the index of each run's first row. Nulls count as empty texts."""
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    ends = np.frombuffer(column.buffers()[1], np.int64)[column.offset :][: len(column) + 1]
    first = 0
    while first < len(column):
        last = int(np.searchsorted(ends, ends[first] + most, side="right")) - 1
        last = min(max(last, first + 1), first + SLICE_ROWS, len(column))
        yield first, column.slice(first, last - first)
        first = last


_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    """``BASE**i`` and its inverse for ``i < size``, kept for the usual slice length."""
    length = max(size, SLICE_BYTES + (1 << 16))
    if length not in _powers:
        tables = []
        for factor in (BASE, BASE_INVERSE):
            steps = np.full(length, factor, np.uint64)
            steps[0] = 1
            tables.append(np.multiply.accumulate(steps))
        if length > SLICE_BYTES + (1 << 16):
            return tables[0], tables[1]
        _powers[length] = (tables[0], tables[1])
    return _powers[length]


def words(texts: pa.Array, word_bytes: np.ndarray) -> Words:
    """Hash the words of each text, with A-Z lower-cased. ``texts`` is one run of
    :func:`text_slices`."""
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset :][: len(texts) + 1]
    low, high = int(offsets[0]), int(offsets[-1])
    if low == high:
        return Words(np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64))
    data = np.frombuffer(texts.buffers()[2], np.uint8, high - low, low)
    offsets = offsets - low
    inside = word_bytes[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    first_bytes = offsets[:-1][offsets[:-1] < len(data)]
    begins[first_bytes] = inside[first_bytes]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    last_bytes = offsets[1:][offsets[1:] > 0] - 1
    ends[last_bytes] = inside[last_bytes]
    begins, ends = np.flatnonzero(begins), np.flatnonzero(ends)
    power, inverse = _power_tables(len(data))
    sums = _LOWER[data]
    sums *= power[: len(data)]
    np.cumsum(sums, out=sums)
    before = np.where(begins > 0, sums[begins - 1], np.uint64(0))
    hashes = mix((sums[ends] - before) * inverse[begins])
    return Words(hashes, np.searchsorted(begins, offsets))


def runs(found: Words, length: int, short: bool) -> Words:
    """Hash every run of ``length`` consecutive words inside each text. With ``short``, a text of
    fewer words, but not none, gives one run of them all."""
    count = np.diff(found.starts)
    n = len(found.hashes)
    if n >= length:
        value = np.zeros(n - length + 1, np.uint64)
        for k in range(length):
            value *= np.uint64(BASE)
            value += found.hashes[k : n - length + 1 + k]
        owner = np.repeat(np.arange(len(count)), count)
        whole = owner[: n - length + 1] == owner[length - 1 :]
        value, owner = mix(value[whole]), owner[: n - length + 1][whole]
    else:
        value, owner = np.zeros(0, np.uint64), np.zeros(0, np.int64)
    few = np.flatnonzero((count > 0) & (count < length)) if short else ()
    if len(few):
        extra = np.zeros(len(few), np.uint64)
        for i, text in enumerate(few):
            total = 0
            for word in found.hashes[found.starts[text] : found.starts[text + 1]].tolist():
                total = (total * BASE + word) & 0xFFFFFFFFFFFFFFFF
            extra[i] = total ^ int(count[text])
        at = np.searchsorted(owner, few)
        value, owner = np.insert(value, at, mix(extra)), np.insert(owner, at, few)
    return Words(value, np.searchsorted(owner, np.arange(len(count) + 1)))


def pack(values: np.ndarray, width: int) -> bytes:
    """Integers as planes of equal-rank bytes, which compression shortens well."""
    values = np.ascontiguousarray(values.astype("<u8"))
    return values.view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()


def unpack(data: bytes, width: int) -> np.ndarray:
    planes = np.frombuffer(data, np.uint8).reshape(width, -1)
    out = np.zeros((planes.shape[1], 8), np.uint8)
    out[:, :width] = planes.T
    return out.view("<u8").ravel()
