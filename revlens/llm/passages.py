"""Passages of at least ``size`` units (words or bytes) that occur more than once in a corpus.

In each run of ``size`` units the short gram with the smallest hash is its anchor, so
equal runs always have equal anchors. Neighbouring runs with one anchor form a span. A
corpus has far fewer spans than units, and most repeats are settled by comparing whole
spans: a span seen before is repeated from end to end. Only spans that share an anchor
but differ are compared in detail, each different one once, however many copies it has.

Details are compared in shards: all spans of an anchor are in one, which a matcher
searches. An anchor whose different spans hold more than ``Units.most`` units, such as a
common phrase in ever new surroundings, would overload a shard's memory; its runs are
spread by their own hashes instead and compared one by one.

Each ``doc_id`` must stand for one text. A row that is stored twice gets two equal results: its words
aren't repeats of themselves, its bytes are. A null or empty text has no units and keeps none.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm.arrays import BYTE, chunks, covered, prefix_sums, range_hash, window_minima, word_hashes, words
from revlens.llm.matchers import found_elsewhere, found_in_earlier
from revlens.llm.store import stored

SHARD_BYTES = 1 << 20
#: Rows of results that leave Python together.
ROWS = 512


@dataclass(frozen=True)
class Units:
    """What texts are made of: words or bytes; ``size`` of them make a passage, ``gram`` an anchor.

    A shard takes an anchor with up to ``most`` units: an automaton needs some 700 bytes
    of memory for each word, a suffix array some 60 for each byte.
    """

    of_words: bool
    size: int
    gram: int
    most: int

    def read(self, column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """Rows from, up to, a hash for each unit, and where each row begins among the units."""
        for first, last, data, bounds in chunks(column):
            if self.of_words:
                starts, ends, row = words(data, bounds)
                yield first, last, word_hashes(data, starts, ends), np.searchsorted(row, np.arange(last - first + 1))
            else:
                yield first, last, BYTE[data], bounds


def spans_of(hashes: np.ndarray, bounds: np.ndarray, units: Units) -> tuple[np.ndarray, ...]:
    """Row, first unit in the row, number of units, anchor and hash of each span."""
    size, gram = units.size, units.gram
    if len(hashes) < size:
        return tuple(np.zeros(0, x) for x in (np.int64, np.int64, np.int64, np.uint64, np.uint64))
    sums = prefix_sums(hashes)
    at = np.arange(len(hashes) - gram + 1)
    grams = range_hash(sums, at, at + gram)
    anchor = window_minima(grams, size - gram + 1)
    row = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    whole = row[: len(anchor)] == row[size - 1 :]
    anchor = np.where(whole, anchor, -1)
    first = np.flatnonzero(np.diff(anchor, prepend=-2))
    last = np.append(first[1:], len(anchor)) - 1
    first, last = first[anchor[first] >= 0], last[anchor[first] >= 0]
    end = last + size
    return row[first], first - bounds[row[first]], end - first, grams[anchor[first]], range_hash(sums, first, end)


def corpus_spans(docs: DataFrame, units: Units) -> DataFrame:
    """``doc_id``, ``start``, ``length``, ``anchor`` and ``span`` (hashes) of all spans."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, _, hashes, bounds in units.read(batch.column("text")):
                row, start, length, anchor, span = spans_of(hashes, bounds, units)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").take(pa.array(row + first)),
                        *map(pa.array, (start, length, anchor.view(np.int64), span.view(np.int64))),
                    ],
                    ["doc_id", "start", "length", "anchor", "span"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        find, f"doc_id {kind}, start bigint, length bigint, anchor bigint, span bigint"
    )


def _content(units: Units):
    """The text of each span asked for; for those with crowded anchors, the hashes of all their runs."""

    def take(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            asked = batch.column("asked").to_pylist()
            column = batch.column("text")
            for first, last, hashes, bounds in units.read(column):
                sums = prefix_sums(hashes)
                data = hashes if units.of_words else None
                rows = []
                for i in range(first, last):
                    if data is None:
                        text = column[i].as_buffer()
                    for x in asked[i]:
                        a = int(bounds[i - first]) + x["start"]
                        b = a + x["length"]
                        if x["crowded"]:
                            at = np.arange(a, b - units.size + 1)
                            runs = range_hash(sums, at, at + units.size).view(np.int64).tolist()
                            rows += [(run, i, x["span"], x["times"], k, None) for k, run in enumerate(runs)]
                        else:
                            start = x["start"]
                            whole = text[start : start + x["length"]].to_pybytes() if data is None else data[a:b].tobytes()
                            rows.append((x["anchor"], i, x["span"], x["times"], 0, whole))
                shard, at, span, times, offset, part = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(shard, pa.int64()),
                        batch.column("doc_id").take(pa.array(at, pa.int64())),
                        *(pa.array(x, pa.int64()) for x in (span, times, offset)),
                        pa.array(part, pa.binary()),
                    ],
                    ["shard", "doc_id", "span", "times", "offset", "part"],
                )

    return take


def _search_shards(units: Units, matcher: Callable[..., np.ndarray]):
    kind = np.uint64 if units.of_words else np.uint8

    def search(rows: pa.Table) -> pa.RecordBatch:
        parts = rows["part"].combine_chunks().cast(pa.large_binary())
        offsets = np.frombuffer(parts.buffers()[1], np.int64)[parts.offset : parts.offset + len(parts) + 1]
        content = np.frombuffer(parts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]].copy().view(kind)
        bounds = (offsets - offsets[0]) // np.dtype(kind).itemsize
        found = matcher(content, bounds, rows["doc_id"].to_numpy(), rows["times"].to_numpy(), units.size)
        edge = np.zeros(len(found) + 1, bool)  # neighbouring runs found make one range, but never across spans
        edge[bounds] = True
        first = np.flatnonzero(found & (edge[:-1] | ~np.append(False, found[:-1])))
        last = np.flatnonzero(found & (edge[1:] | ~np.append(found[1:], False)))
        of = np.searchsorted(bounds, first, "right") - 1
        return pa.RecordBatch.from_arrays(
            [
                *(rows[c].take(pa.array(of)).combine_chunks() for c in ("doc_id", "span")),
                pa.array(first - bounds[of]),
                pa.array(last - first + units.size),
            ],
            ["first_doc", "span", "offset", "length"],
        )

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            waiting.append(batch)
            if sum(x.column("part").nbytes for x in waiting) < SHARD_BYTES:
                continue
            rows = pa.Table.from_batches(waiting)
            shard = rows["shard"].to_numpy()
            end = int(np.searchsorted(shard, shard[-1]))  # the last anchor may go on in the next batch
            if end:
                yield search(rows.slice(0, end))
            waiting = rows.slice(end).to_batches()
        if sum(map(len, waiting)):
            yield search(pa.Table.from_batches(waiting))

    return each


def repeated_ranges(docs: DataFrame, units: Units, matcher: Callable[..., np.ndarray], only_later: bool) -> DataFrame:
    """``doc_id`` and ``ranges`` (``start``, ``length`` in units) of its repeated runs.

    With ``only_later``, a run counts as repeated if a document with a smaller id has
    it; else if it stands at any other place, in the same document or another.
    """
    spans = stored(corpus_spans(docs, units), "spans")
    first = F.min(F.struct("doc_id", "start", "length")).alias("first")
    different = stored(spans.groupBy("anchor", "span").agg(first, F.count("*").alias("times")), "different-spans")
    varied = different.groupBy("anchor").agg(F.count("*").alias("variants"), F.sum("first.length").alias("units"))
    varied = varied.where("variants > 1")
    asked = (
        different.join(varied, "anchor")
        .select("first.*", "anchor", "span", "times", (F.col("units") > units.most).alias("crowded"))
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("start", "length", "anchor", "span", "times", "crowded")).alias("asked"))
    )
    kind = docs.schema["doc_id"].dataType.simpleString()
    content = stored(
        docs.select("doc_id", "text").join(asked, "doc_id").mapInArrow(
            _content(units), f"shard bigint, doc_id {kind}, span bigint, times bigint, offset bigint, part binary"
        ),
        "span-content",
    )
    in_shards = (
        content.where("part is not null")
        .repartition("shard")
        .sortWithinPartitions("shard")
        .mapInArrow(_search_shards(units, matcher), f"first_doc {kind}, span bigint, offset bigint, length bigint")
    )
    crowded = content.where("part is null")
    runs = crowded.groupBy("shard").agg(F.min("doc_id").alias("earliest"), F.sum("times").alias("all_times"))
    again = (F.col("earliest") < F.col("doc_id")) if only_later else (F.col("all_times") > 1)
    one_by_one = crowded.join(runs, "shard").where(again)
    one_by_one = one_by_one.select(
        F.col("doc_id").alias("first_doc"), "span", "offset", F.lit(units.size).alias("length")
    )
    partly = in_shards.union(one_by_one).withColumnRenamed("length", "found")
    copied = different.select("anchor", "span", F.col("first.doc_id").alias("first_doc"), "times")
    whole = spans.join(copied, ["anchor", "span"])  # together 128 bits, so that no chance match deletes text
    whole = whole.where((F.col("first_doc") < F.col("doc_id")) if only_later else (F.col("times") > 1))
    ranges = whole.select("doc_id", "start", "length").union(
        spans.join(partly, (spans["span"] == partly["span"]) & (spans["doc_id"] == partly["first_doc"])).select(
            "doc_id", F.col("start") + F.col("offset"), "found"
        )
    )
    return ranges.groupBy("doc_id").agg(F.collect_list(F.struct("start", "length")).alias("ranges"))


def without_ranges(docs: DataFrame, ranges: DataFrame, units: Units) -> DataFrame:
    """What is left of each text: ``doc_id``, ``n_units``, ``n_removed``, ``n_spans`` and ``kept`` (bytes).

    ``n_spans`` counts the removed stretches. Kept words are joined by one space; kept
    bytes follow each other as they are.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in range(0, len(batch), ROWS):
                rows = batch.slice(part, ROWS)
                out = []
                for text, found in zip(rows.column("text"), rows.column("ranges"), strict=True):
                    text = (text.as_py() or "").encode()
                    parts = text.split() if units.of_words else text
                    removed = np.zeros(len(parts), bool)
                    if found.is_valid:
                        start = found.values.field("start").to_numpy()
                        removed = covered(start, start + found.values.field("length").to_numpy(), len(parts))
                    if units.of_words:
                        kept = b" ".join(compress(parts, ~removed))
                    else:
                        kept = np.frombuffer(text, np.uint8)[~removed].tobytes()
                    out.append((len(parts), int(removed.sum()), int((np.diff(removed.astype(np.int8), prepend=0) == 1).sum()), kept))
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), *map(pa.array, zip(*out, strict=True))],
                    ["doc_id", "n_units", "n_removed", "n_spans", "kept"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return (
        docs.select("doc_id", "text")
        .join(ranges, "doc_id", "left")
        .mapInArrow(cut, f"doc_id {kind}, n_units bigint, n_removed bigint, n_spans bigint, kept binary")
    )


WORDS = Units(of_words=True, size=50, gram=10, most=1 << 16)
BYTES = Units(of_words=False, size=200, gram=20, most=1 << 22)


def drop_repeated_passages(docs: DataFrame, units: Units = WORDS) -> DataFrame:
    """Each text without the runs of words that a document with a smaller id has, too."""
    return without_ranges(docs, repeated_ranges(docs, units, found_in_earlier, only_later=True), units)


def drop_repeated_bytes(docs: DataFrame, units: Units = BYTES) -> DataFrame:
    """Each text without the runs of bytes that stand at any other place, too."""
    return without_ranges(docs, repeated_ranges(docs, units, found_elsewhere, only_later=False), units)
