"""Word shingles of whole texts as 64-bit hashes, computed on Arrow buffers.

Words are runs of bytes other than space and U+0009..U+000D, with A-Z lower-cased. A text's
shingle set holds each distinct run of `width` words; a shorter text has one shingle, its whole
word sequence; a text without words, or null, has none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

WIDTH = 5
CHUNK_BYTES = 1 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_CODES = np.random.default_rng(7).integers(1, 2**64, 256, dtype=np.uint64)[_LOWER]
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)


def mix(x: np.ndarray) -> np.ndarray:
    """Finalise 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def string_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts and the offset of each text in them; null counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[bounds[0] : bounds[-1]], bounds - bounds[0]


def row_chunks(bounds: np.ndarray) -> Iterator[tuple[int, int]]:
    """Row ranges of about CHUNK_BYTES each; a longer text is a range of its own."""
    row = 0
    while row < len(bounds) - 1:
        end = max(row + 1, int(np.searchsorted(bounds, bounds[row] + CHUNK_BYTES, "right")) - 1)
        yield row, end
        row = end


def hash_powers(bounds: np.ndarray, chunks: list[tuple[int, int]]) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base, and their inverses, for the longest of the row ranges."""
    longest = max((int(bounds[last] - bounds[first]) for first, last in chunks), default=0)
    return _powers(_BASE, longest + 1), _powers(_INVERSE, longest + 1)


def word_spans(raw: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte of every word, and the byte after its last; words end where their text does."""
    edge = np.zeros(len(raw) + 1, bool)
    edge[bounds] = True
    solid = np.concatenate([[False], ~_SPACE[raw], [False]])
    starts = np.flatnonzero(solid[1:-1] & (edge[:-1] | ~solid[:-2]))
    return starts, np.flatnonzero(solid[1:-1] & (edge[1:] | ~solid[2:])) + 1


def span_hashes(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray, powers: np.ndarray, inverses: np.ndarray) -> np.ndarray:
    """64-bit hash of each byte span, the same for A-Z and a-z."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_CODES[raw] * powers[: len(raw)])])
    return mix((sums[ends] - sums[starts]) * inverses[starts])


def word_hashes(
    raw: np.ndarray, bounds: np.ndarray, powers: np.ndarray, inverses: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, and for each text the position of its first word (one more at the end)."""
    starts, ends = word_spans(raw, bounds)
    return span_hashes(raw, starts, ends, powers, inverses), np.searchsorted(starts, bounds)


def shingle_sets(texts: pa.Array, width: int = WIDTH) -> Iterator[np.ndarray]:
    """For each text, the sorted distinct 64-bit hashes of its shingles."""
    factors = np.random.default_rng(11).integers(0, 2**63, width, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    raw, bounds = string_buffers(texts)
    chunks = list(row_chunks(bounds))
    powers, inverses = hash_powers(bounds, chunks)
    for first, last in chunks:
        part = bounds[first : last + 1]
        words, at = word_hashes(raw[part[0] : part[-1]], part - part[0], powers, inverses)
        whole = np.zeros(max(0, len(words) - width + 1), np.uint64)
        for k in range(width):
            whole += words[k : k + len(whole)] * factors[k]
        whole = mix(whole)
        for a, b in zip(at[:-1].tolist(), at[1:].tolist(), strict=True):
            if b - a >= width:
                found = np.sort(whole[a : b - width + 1])
                yield found[np.concatenate([[True], found[1:] != found[:-1]])]
            elif b > a:
                yield mix(np.sum(words[a:b] * factors[: b - a], keepdims=True) + np.uint64(b - a))
            else:
                yield np.zeros(0, np.uint64)
