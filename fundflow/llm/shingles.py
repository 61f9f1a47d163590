"""Word shingles of whole texts as sets of 64-bit hashes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from fundflow.llm.hashing import BASE, mix, powers, span_hashes

# ASCII white space (space, tab, line feed, vertical tab, form feed, carriage return).
WHITE = np.zeros(256, dtype=bool)
WHITE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
# Every byte with A-Z lower-cased.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32
# Texts are cut into shingles together until they have so many bytes or are so many.
BYTES_AT_ONCE = 1 << 18
TEXTS_AT_ONCE = 512
# Bytes hashed at a time, few enough for a processor's cache.
BLOCK = 1 << 15


def shingle_groups(texts: pa.Array | pa.ChunkedArray, width: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The shingle sets of a column of texts, a group of consecutive texts at a time.

    Yields the sorted distinct hashes of the runs of `width` words, one text after the other, and how many each
    text has. A text with fewer words is one shingle, its whole word sequence; one without words, or NULL, has none.
    """
    for chunk in texts.chunks if isinstance(texts, pa.ChunkedArray) else [texts]:
        chunk = chunk.cast(pa.large_string()).fill_null("")
        _, places, content = chunk.buffers()
        edges = np.frombuffer(places, dtype=np.int64)[chunk.offset:chunk.offset + len(chunk) + 1] if len(chunk) else []
        data = np.frombuffer(content or b"", dtype=np.uint8)
        at = 0
        while at < len(chunk):
            to = int(np.searchsorted(edges, edges[at] + BYTES_AT_ONCE, "right")) - 1
            to = min(max(to, at + 1), at + TEXTS_AT_ONCE, len(chunk))
            yield _shingles(LOWER[data[edges[at]:edges[to]]], edges[at:to + 1] - edges[at], width)
            at = to


def shingle_sets(texts: pa.Array | pa.ChunkedArray, width: int) -> Iterator[np.ndarray]:
    """The shingle set of each text (see shingle_groups)."""
    for shingles, sizes in shingle_groups(texts, width):
        yield from np.split(shingles, np.cumsum(sizes)[:-1])


def _shingles(data: np.ndarray, edges: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Shingles of the texts that lie in data between edges, and how many each has."""
    words, first = _words(data, edges)
    length = np.diff(first)
    factors = powers(BASE, width + 1)[1:]
    total = np.full(len(words), width, dtype=np.uint64)
    for i, factor in enumerate(factors[:len(words)]):
        total[:len(words) - i] += words[i:] * factor
    for short in range(1, width):
        own = first[:-1][length == short]
        total[own] = short + sum(words[own + i] * factors[i] for i in range(short))
    runs = np.where(length < width, np.minimum(length, 1), length - width + 1)
    ends = np.cumsum(runs)
    starts = ends - runs
    total = mix(total[np.arange(runs.sum()) + np.repeat(first[:-1] - starts, runs)])
    for a, b in zip(starts.tolist(), ends.tolist()):
        total[a:b].sort()
    new = np.append(True, total[1:] != total[:-1])[:len(total)]
    new[starts[runs > 0]] = True
    upto = np.append(0, np.cumsum(new))
    return total[new], upto[ends] - upto[starts]


def _words(data: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each word, in order, and the place of each text's first word among them."""
    blank = WHITE[data]
    opens, closes = ~blank, ~blank
    opens[1:] &= blank[:-1]
    closes[:-1] &= blank[1:]
    filled = edges[:-1] < edges[1:]
    begin, last = edges[:-1][filled], edges[1:][filled] - 1
    opens[begin], closes[last] = ~blank[begin], ~blank[last]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    out, at = np.empty(len(starts), dtype=np.uint64), 0
    while at < len(starts):
        first = int(starts[at])
        to = max(at + 1, int(np.searchsorted(ends, first + BLOCK, "right")))
        out[at:to] = span_hashes(data[first:int(ends[to - 1])], starts[at:to] - first, ends[at:to] - first)
        at = to
    return out, np.searchsorted(starts, edges)
