"""Words of whole texts as 64-bit hashes, computed on an Arrow column's bytes with numpy.

No string object is made per word: a lookup table says which bytes belong to words, and
a polynomial hash of every word comes from one pass over the buffer.  Two different
words share a hash with a probability of about 2**-60.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_SLICE = 1 << 18
_BASE = 6364136223846793005
_U = np.uint64


def _powers(base: int, n: int) -> np.ndarray:
    return np.cumprod(np.full(n, base % 2**64, np.uint64))


_POWERS, _INVERSE = _powers(_BASE, _SLICE), _powers(pow(_BASE, -1, 2**64), _SLICE)

# Words of letters, digits and all non-ASCII characters; everything else separates.
ALPHANUMERIC = np.ones(256, bool)
for _low, _high in ((0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F)):
    ALPHANUMERIC[_low:_high + 1] = False
# Words between ASCII white space.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x20]] = False


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits; a bijection."""
    x = (x ^ (x >> _U(33))) * _U(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> _U(33))) * _U(0xC4CEB9FE1A85EC53)
    return x ^ (x >> _U(33))


def _byte_values(is_word: np.ndarray) -> np.ndarray:
    """A random value per word byte, the same for 'A' and 'a'; 0 for separators."""
    values = mix(np.arange(1, 257, dtype=np.uint64)) | _U(1)
    values[ord("A"):ord("Z") + 1] = values[ord("a"):ord("z") + 1]
    return np.where(is_word, values, _U(0))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and each text's offset in them; null is an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    if not len(column) or data is None:
        return np.empty(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset:column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets.astype(np.int64) - int(offsets[0])


def pieces_of(batches: Iterator[pa.RecordBatch], text: int, size: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """The batches cut into runs of rows whose texts (column ``text``) have about ``size`` bytes together.

    Bounds the memory of what is computed from a batch; a longer text is a run of its own.
    """
    for batch in batches:
        offsets, low = text_bytes(batch.column(text))[1], 0
        while low < batch.num_rows:
            high = max(int(np.searchsorted(offsets, offsets[low] + size, "right")) - 1, low + 1)
            yield batch.slice(low, high - low)
            low = high


def hash_words(column: pa.Array, is_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a column, A-Z as a-z, and the index of each text's first word.

    ``is_word`` says for each byte whether it belongs to a word.  Works through the
    bytes in slices that end between words, so temporary memory doesn't follow the
    length of a text.
    """
    data, offsets = text_bytes(column)
    values = _byte_values(is_word)
    hashes, places, low = [], [], 0
    while low < len(data):
        size = _SLICE
        while True:
            part = data[low:low + size]
            inside = is_word[part]
            if low + size >= len(data):
                break
            gaps = np.flatnonzero(~inside[-4096:]) if len(inside) > 4096 else np.flatnonzero(~inside)
            edge = offsets[np.searchsorted(offsets, low + size, "right") - 1] - low
            cut = max(int(gaps[-1]) + 1 + max(len(inside) - 4096, 0) if len(gaps) else 0, int(edge))
            if cut > 0:
                part, inside = part[:cut], inside[:cut]
                break
            size *= 2
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        edges = offsets[np.searchsorted(offsets, low):np.searchsorted(offsets, low + len(part))] - low
        first[edges] = inside[edges]
        starts = np.flatnonzero(first)
        if len(starts):
            up, down = (_POWERS, _INVERSE) if len(part) <= _SLICE else (
                _powers(_BASE, len(part)), _powers(pow(_BASE, -1, 2**64), len(part)))
            hashes.append(mix(np.add.reduceat(values[part] * up[:len(part)], starts) * down[starts]))
            places.append(starts + low)
        low += len(part)
    if not hashes:
        return np.empty(0, np.uint64), np.zeros(len(offsets), np.int64)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(places), offsets)


def ragged(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The indices starts[i] .. starts[i] + counts[i] - 1 of all i, one after the other."""
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - counts), counts)
