"""Benchmark passages in documents, found by shared q-grams and proven by alignment.

Texts are compared in lower case with everything but letters and digits as single
spaces. A passage of ``m`` characters with at most ``k`` edits shares at least
``m + 1 - q * (k + 1)`` of its q-grams with the original, and their diagonals (place
in the document less place in the passage) differ by at most ``k``. Shared
q-grams are therefore counted in overlapping diagonal bands; bands that reach the
bound are aligned with the passage, and those within ``k`` edits are reported.

Benchmark items often share their opening, such as an instruction. The bound holds for any
choice of a passage's q-grams, less one for each left out. So those that many passages
share are left out as far as the bound allows; the passages found stay the same.

``k`` is ``max_edits`` times the passage's length, less where the bound would reach
zero. Passages shorter than ``q`` characters can't be told from chance and are
passed over, as are null ones; null and empty documents contain nothing. Texts may be of any
length. Repeated documents are each reported, repeated items once for each document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from revlens.llm.arrays import chunks, lower

MAX_EDITS = 0.05
Q = 12
#: Bytes of passages that one pass over the documents carries along.
BLOCK_BYTES = 4 << 20
#: A q-gram in more passages than this is common.
COMMON = 8
#: Shared q-grams that a band needs at least, where common ones are left out.
LEAST_SHARED = 16
#: Shared q-grams counted at a time; bounds the memory, not the result.
AT_ONCE = 1 << 20
_SLOTS = 22
_SPACE = 0x20
_SEPARATES = ~np.isin(np.arange(256), [*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)])


def comparable(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bytes in the form compared, the rows' bounds in them, and where each byte stood."""
    data = np.where(_SEPARATES[data], np.uint8(_SPACE), lower(data))
    space = data == _SPACE
    keep = ~space
    keep[1:] |= ~space[:-1]
    inner = bounds[1:-1]
    keep[inner[inner < len(data)]] = True  # a row never loses its first byte to the row before
    place = np.flatnonzero(keep)
    return data[place], np.searchsorted(place, bounds), place


def qgrams(data: np.ndarray) -> np.ndarray:
    """A hash of the ``Q`` bytes from each place on."""
    count = len(data) - Q + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    data = np.ascontiguousarray(data)
    eight = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    return eight[:count] * np.uint64(0x9E3779B97F4A7C15) ^ eight[Q - 8 : Q - 8 + count] * np.uint64(0xC2B2AE3D27D4EB4F)


def _slot(grams: np.ndarray) -> np.ndarray:
    return (grams * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(64 - _SLOTS)


def _without_common(grams: np.ndarray, item: np.ndarray, needed: np.ndarray) -> np.ndarray:
    """Which of the sorted q-grams to keep, so that each passage can still do with ``LEAST_SHARED`` of them."""
    held = np.searchsorted(grams, grams, "right") - np.searchsorted(grams, grams)
    order = np.lexsort((-held, item))  # the most common ones of each passage first
    nth = np.arange(len(order)) - np.searchsorted(item[order], item[order])
    keep = np.ones(len(grams), bool)
    keep[order] = (held[order] <= COMMON) | (nth >= needed[item[order]] - LEAST_SHARED)
    return keep


@dataclass(frozen=True)
class PassageIndex:
    """The q-grams of some passages, with the passage and place of each.

    ``grams`` has each q-gram once, in order. ``entries`` has one value for each q-gram of each
    passage, in order, too: the q-gram's number in ``grams`` times the number of passages, plus
    the passage's number.
    """

    items: list
    texts: list[np.ndarray]
    edits: np.ndarray
    needed: np.ndarray
    grams: np.ndarray
    entries: np.ndarray
    place: np.ndarray

    @classmethod
    def of(cls, items: list, passages: pa.Array, max_edits: float) -> PassageIndex:
        texts: list[np.ndarray] = []
        for first, last, data, bounds in chunks(passages):
            data, bounds, _ = comparable(data, bounds)
            texts += [np.trim_zeros(data[a:b] - _SPACE) + _SPACE for a, b in zip(bounds, bounds[1:], strict=False)]
        sizes = np.array([len(x) for x in texts], np.int64)
        edits = np.clip(np.minimum(sizes * max_edits, sizes / Q - 1), 0, None).astype(np.int64)
        needed = sizes + 1 - Q * (edits + 1)
        grams = [qgrams(x) for x in texts]
        item = np.repeat(np.arange(len(texts)), [len(x) for x in grams])
        place = np.concatenate([np.arange(len(x)) for x in grams] or [item])
        flat = np.concatenate(grams or [np.zeros(0, np.uint64)])
        order = np.lexsort((item, flat))
        keep = _without_common(flat[order], item[order], needed)
        needed = needed - np.bincount(item[order[~keep]], minlength=len(texts))
        order = order[keep]
        different, number = np.unique(flat[order], return_inverse=True)
        return cls(items, texts, edits, needed, different, number * len(texts) + item[order], place[order])

    def shared(self, grams: np.ndarray, first: int, end: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """All places of some q-grams (by number) in the passages from ``first`` up to ``end``, a few passages at a time.

        Gives which of ``grams`` it is, the passage and the place in it.
        """
        low = np.searchsorted(self.entries, grams * len(self.texts) + first)
        count = np.searchsorted(self.entries, grams * len(self.texts) + end) - low
        total = int(count.sum())
        if total > AT_ONCE and end - first > 1:
            for half in ((first, (first + end) // 2), ((first + end) // 2, end)):
                yield from self.shared(grams, *half)
        elif total:
            entry = np.repeat(low - np.cumsum(count) + count, count) + np.arange(total)
            yield np.repeat(np.arange(len(grams)), count), self.entries[entry] % len(self.texts), self.place[entry]

    def table(self) -> np.ndarray:
        """Whether any q-gram falls into each slot; rules out most of a document at once."""
        found = np.zeros(1 << _SLOTS, bool)
        found[_slot(self.grams)] = True
        return found


def aligned(passage: np.ndarray, text: np.ndarray, low: int, high: int, edits: int) -> tuple[int, int, int] | None:
    """Least edits between the passage and a stretch of ``text``, if at most ``edits``, and the stretch.

    Only alignments on the diagonals from ``low`` to ``high`` are tried.
    """
    width = high - low + 1
    steps = np.arange(width)
    far = len(passage) + len(text) + 1
    shown = np.zeros(len(passage) + width, np.int16) - 1  # text under the band, -1 outside it
    a, b = max(0, low), min(len(text), low + len(shown))
    shown[a - low : max(a, b) - low] = text[a:b]
    # A cell holds edits and, below them, where the stretch began.
    scale = len(shown) + 1
    cost = np.where((steps + low >= 0) & (steps + low <= len(text)), steps, far * scale)
    for i, letter in enumerate(passage):
        new = cost + (shown[i : i + width] != letter) * scale
        new[:-1] = np.minimum(new[:-1], cost[1:] + scale)
        cost = np.minimum.accumulate(new - steps * scale) + steps * scale
    best = int(np.argmin(cost // scale))
    least, start = divmod(int(cost[best]), scale)
    return (least, max(0, start + low), min(len(text), len(passage) + best + low)) if least <= edits else None


def _full_bands(row: np.ndarray, item: np.ndarray, band: np.ndarray, needed: np.ndarray) -> np.ndarray:
    """Row, item and band (as three rows) of each band that holds the shared q-grams its item needs."""
    # Each place counts in two bands, so that no region is cut.
    keys = np.concatenate([np.stack([row, item, band]), np.stack([row, item, band - 1])], axis=1)
    keys = keys[:, np.lexsort(keys[::-1])]
    edge = np.flatnonzero(np.append(True, (np.diff(keys) != 0).any(axis=0)))
    return keys[:, edge[np.diff(np.append(edge, keys.shape[1])) >= needed[keys[1, edge]]]]


def passages_in(column: pa.Array, index: PassageIndex, table: np.ndarray) -> list[tuple[int, int, int, int, int]]:
    """Row, item, edits, and first and end byte of each passage found: its closest copy in each row."""
    found: dict[tuple[int, int], tuple[int, int, int]] = {}
    for first, _, raw, raw_bounds in chunks(column):
        data, bounds, place = comparable(raw, raw_bounds)
        grams = qgrams(data)
        at = np.flatnonzero(table[_slot(grams)])
        number = np.searchsorted(index.grams, grams[at])
        known = np.append(index.grams, np.uint64(0))[number] == grams[at]
        known &= number < len(index.grams)
        at, number = at[known], number[known]
        for which, item, start in index.shared(number, 0, len(index.texts)):
            row = np.searchsorted(bounds, at[which], "right") - 1
            band = (at[which] - start + len(data)) // (index.edits[item] + 1)
            for r, i, b in _full_bands(row, item, band, index.needed).T.tolist():
                k = int(index.edits[i])
                low = b * (k + 1) - len(data) - int(bounds[r])
                match = aligned(index.texts[i], data[bounds[r] : bounds[r + 1]], low - k, low + 3 * k + 1, k)
                if match and match < found.get((first + r, i), (k + 1, 0, 0)):
                    begin, end = place[bounds[r] + match[1]], place[bounds[r] + match[2] - 1] + 1
                    found[first + r, i] = (match[0], int(begin - raw_bounds[r]), int(end - raw_bounds[r]))
    return sorted((*key, *value) for key, value in found.items())


def passage_indexes(passages: DataFrame, max_edits: float = MAX_EDITS, block_bytes: int = BLOCK_BYTES) -> Iterator[PassageIndex]:
    """Indexes over ``passages`` (``item_id``, ``text``), each of a bounded share of them."""
    passages = passages.select("item_id", "text").where("text is not null").distinct()
    size = passages.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // block_bytes + 1
    for block in range(blocks):
        rows = passages.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).orderBy("item_id", "text").toArrow()
        yield PassageIndex.of(rows["item_id"].to_pylist(), rows["text"].combine_chunks(), max_edits)


def find_passages(docs: DataFrame, passages: DataFrame, max_edits: float = MAX_EDITS) -> DataFrame:
    """Each document with each passage it contains: ``doc_id``, ``item_id``, ``edits``, ``first_byte``, ``end_byte``.

    The last two give the copy's place in the text's UTF-8 bytes. Passages beyond
    what one pass carries take further passes over ``docs``.
    """
    kinds = docs.schema["doc_id"].dataType.simpleString(), passages.schema["item_id"].dataType.simpleString()
    schema = f"doc_id {kinds[0]}, item_id {kinds[1]}, edits int, first_byte bigint, end_byte bigint"

    def find(index: PassageIndex):
        def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            table = index.table()
            for batch in batches:
                rows = passages_in(batch.column("text"), index, table)
                row, item, edits, begin, end = zip(*rows, strict=True) if rows else ([],) * 5
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").take(pa.array(row, pa.int64())),
                        pa.array([index.items[i] for i in item], item_type),
                        pa.array(edits, pa.int32()),
                        pa.array(begin, pa.int64()),
                        pa.array(end, pa.int64()),
                    ],
                    ["doc_id", "item_id", "edits", "first_byte", "end_byte"],
                )

        return docs.select("doc_id", "text").mapInArrow(each, schema)

    item_type = to_arrow_type(passages.schema["item_id"].dataType)
    return reduce(DataFrame.union, map(find, passage_indexes(passages, max_edits)))


def drop_contaminated(docs: DataFrame, passages: DataFrame, max_edits: float = MAX_EDITS) -> DataFrame:
    """The rows of ``docs`` that contain none of the passages, with all their columns."""
    column = docs.columns.index("text")

    def without(docs: DataFrame, index: PassageIndex) -> DataFrame:
        def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            table = index.table()
            for batch in batches:
                clean = np.ones(batch.num_rows, bool)
                clean[[row for row, *_ in passages_in(batch.column(column), index, table)]] = False
                yield batch.filter(pa.array(clean))

        return docs.mapInArrow(each, docs.schema)

    return reduce(without, passage_indexes(passages, max_edits), docs)
