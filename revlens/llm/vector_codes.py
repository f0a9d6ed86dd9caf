"""Compression of vectors to short codes, learned with pivot bounds.

A vector is cut into parts of equal width, and each part is replaced by the number of the
nearest entry in that part's codebook. Codebooks are learned in rounds: assign every part
to its nearest entry, then move each entry to the mean of its parts. All arithmetic is on
integers, so the same table always gives the same codes.

Finding the nearest entry costs little because the distance of every part to a few fixed
pivots is worked out once and stored beside it. By the triangle inequality, the distances
of a part and of an entry to the same pivot differ by no more than the two are apart. In
each round these lower bounds order the entries, and only those that may still be nearest
are compared exactly.

Rows whose vector is null, or holds a null, NaN or infinite component, have no code and are
left out, as are components so large that squared distances would not fit 64 bits (beyond
46,340 for 64 components). Shorter vectors are filled up with zeros, as are all vectors if their
length is no multiple of the number of parts. Of equal distances the lower entry wins.
Repeated rows are coded each by itself. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.llm.store import stored

SCALE = 4096
PARTS = 8
ENTRIES = 16
ROUNDS = 6
PIVOTS = 4


@dataclass(frozen=True)
class Codebooks:
    """Entries by part, number and place in the part; and by part the pivots, chosen among the first entries."""

    entries: np.ndarray
    pivots: np.ndarray

    @classmethod
    def starting_with(cls, vectors: np.ndarray, parts: int, pivots: int) -> Codebooks:
        entries = vectors.reshape(len(vectors), parts, -1).swapaxes(0, 1).copy()
        return cls(entries, np.stack([_spread(part, pivots) for part in entries]))

    def moved(self, totals: dict[int, int]) -> Codebooks:
        """Each entry at the mean of its parts; ``totals`` has their sums and number by place, as :func:`_totals` lists them."""
        entries = self.entries.copy()
        width = entries.shape[2]
        for at in np.ndindex(entries.shape[:2]):
            first = int(np.ravel_multi_index(at, entries.shape[:2])) * (width + 1)
            if count := totals.get(first + width):
                entries[at] = [totals[first + i] // count for i in range(width)]
        return Codebooks(entries, self.pivots)


def _spread(points: np.ndarray, count: int) -> np.ndarray:
    """``count`` of the points, each far from those chosen before it."""
    chosen = [0]
    near = _squares(points - points[0])
    while len(chosen) < min(count, len(points)):
        chosen.append(int(near.argmax()))
        near = np.minimum(near, _squares(points - points[chosen[-1]]))
    return points[chosen]


def _squares(x: np.ndarray) -> np.ndarray:
    return np.einsum("...i,...i->...", x, x)


def _to_pivots(parts: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Distance of each part (rows) to each pivot (columns)."""
    return np.sqrt(_squares(parts[:, None] - pivots[None]).astype(np.float64))


def nearest(parts: np.ndarray, to_pivots: np.ndarray, entries: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of the entry nearest to each part."""
    entry_to_pivots = _to_pivots(entries, pivots)
    bound = np.zeros((len(parts), len(entries)))
    for part, entry in zip(to_pivots.T, entry_to_pivots.T, strict=True):
        # Distances are stored in 32 bits; the small allowance covers their rounding.
        apart = np.abs(part[:, None] - entry) - 1e-6 * (part[:, None] + entry)
        np.maximum(bound, apart, out=bound)
    bound *= bound
    order = np.argsort(bound, axis=1, kind="stable")
    best = np.full(len(parts), np.iinfo(np.int64).max)
    number = np.full(len(parts), len(entries))
    open_ = np.arange(len(parts))
    for candidates in order.T:
        open_ = open_[bound[open_, candidates[open_]] <= best[open_]]
        if not len(open_):
            break
        candidate = candidates[open_]
        apart = _squares(parts[open_] - entries[candidate])
        better = (apart < best[open_]) | ((apart == best[open_]) & (candidate < number[open_]))
        best[open_[better]], number[open_[better]] = apart[better], candidate[better]
    return number, best


def _finite(vector: str) -> Column:
    return F.col(vector).isNotNull() & F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))


def _integers(column: pa.ListArray, width: int) -> np.ndarray:
    """One row of ``width`` scaled components for each vector, with zeros where it is shorter."""
    lengths = column.value_lengths().to_numpy()
    out = np.zeros((len(column), width), np.int64)
    place = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    values = column.flatten().to_numpy(zero_copy_only=False)
    out[np.repeat(np.arange(len(column)), lengths), place] = np.floor(values * SCALE)
    return out


def _unpacked(column: pa.Array, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), -1)


def _assigned(batch: pa.RecordBatch, books: Codebooks) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each part of the vectors: its components, and number and distance of the nearest entries."""
    parts = _unpacked(batch.column("components"), np.int32).reshape(batch.num_rows, len(books.entries), -1).astype(np.int64)
    to_pivots = _unpacked(batch.column("to_pivots"), np.float32).reshape(batch.num_rows, len(books.entries), -1)
    for i, (entries, pivots) in enumerate(zip(books.entries, books.pivots, strict=True)):
        yield parts[:, i], *nearest(parts[:, i], to_pivots[:, i].astype(np.float64), entries, pivots)


def _totals(vectors: DataFrame, books: Codebooks) -> dict[int, int]:
    """For each entry in turn, the sums of its parts' components and the number of its parts."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, width = books.entries.shape[1:]
        totals = np.zeros((len(books.entries), count, width + 1), np.int64)
        for batch in batches:
            for total, (parts, number, _) in zip(totals, _assigned(batch, books) if batch.num_rows else (), strict=False):
                np.add.at(total, number, np.pad(parts, ((0, 0), (0, 1)), constant_values=1))
        slots = np.flatnonzero(np.repeat(totals[..., -1].ravel() > 0, width + 1))
        yield pa.RecordBatch.from_pydict({"slot": slots, "total": totals.ravel()[slots]})

    sums = vectors.mapInArrow(add, "slot bigint, total bigint").groupBy("slot")
    return {r.slot: int(r.total) for r in sums.agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect()}


def compress_vectors(
    vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS, pivots: int = PIVOTS
) -> tuple[DataFrame, Codebooks | None]:
    """Codes of ``vectors`` (``vec_id``, ``embedding``, ``label``), and the codebooks they refer to.

    Codebooks start as the parts of the vectors with the smallest ids. The result has
    ``vec_id``, ``label``, ``code`` (an entry number for each part) and ``error``, the squared
    distance between the vector and what its code stands for. Only sums for each entry pass
    through the driver.
    """
    given = vectors.select("vec_id", "label", F.col("embedding").cast("array<double>").alias("embedding"))
    given = given.where(_finite("embedding"))
    width = -(-(given.agg(F.max(F.size("embedding"))).first()[0] or 0) // parts) * parts
    kinds = ", ".join(f"{name} {given.schema[name].dataType.simpleString()}" for name in ("vec_id", "label"))
    result = f"{kinds}, code array<int>, error bigint"
    if not width:
        return given.sparkSession.createDataFrame([], result), None
    largest = isqrt(2**63 // (4 * width)) // SCALE
    given = given.where(F.forall("embedding", lambda x: F.abs(x) <= largest))
    first = given.orderBy("vec_id", "embedding", "label").limit(entries).select("embedding").toArrow()
    if not len(first):
        return given.sparkSession.createDataFrame([], result), None
    start = _integers(first["embedding"].combine_chunks(), width)
    books = Codebooks.starting_with(start, parts, pivots)
    fixed = books.pivots

    def prepare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            components = _integers(batch.column("embedding"), width)
            cut = components.reshape(len(components), parts, -1)
            far = np.stack([_to_pivots(cut[:, i], fixed[i]) for i in range(parts)], axis=1)
            packed = [[row.tobytes() for row in x] for x in (components.astype(np.int32), far.astype(np.float32))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("label"), *(pa.array(x, pa.binary()) for x in packed)],
                ["vec_id", "label", "components", "to_pivots"],
            )

    ready = stored(given.mapInArrow(prepare, f"{kinds}, components binary, to_pivots binary"), "vectors")
    for _ in range(rounds):
        books = books.moved(_totals(ready, books))
    final = books

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(_assigned(batch, final)) if batch.num_rows else []
            code = np.array([number for _, number, _ in found], np.int32).reshape(parts, batch.num_rows).T
            error = sum((apart for _, _, apart in found), np.zeros(batch.num_rows, np.int64))
            codes = pa.ListArray.from_arrays(np.arange(len(code) + 1, dtype=np.int32) * parts, pa.array(code.ravel()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("label"), codes, pa.array(error)], ["vec_id", "label", "code", "error"]
            )

    return stored(ready.mapInArrow(encode, result), "codes"), books
