"""Quality rules whose thresholds follow the data.

What is normal differs by language and source, so each (``lang``, ``source``) group
gets its own limits from quantile sketches of its texts that pass the base rules, so
that a source full of junk doesn't make junk normal. Sketches merge, so a language and the
whole corpus have limits, too. A group's limits are the mean of its own, weighted by its number of
texts, and its language's, which count as ``PRIOR_TEXTS`` texts; a language's are blended with the
corpus's in the same way. So limits move smoothly as a group grows. A limit lies ``REACH`` times the middle half's spread (at
least ``LEAST_SPREAD``) beyond the quartiles, far enough that ordinary texts stay. Shares
of symbols and repeats have only an upper limit: a text can't have too few of them.

Null languages and sources form groups of their own. Repeated rows count each by itself, and a
text is read whole, however long. Null, empty and blank texts have
no words and fail the base rules.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.llm.arrays import SPACE, chunks, covered, mix, prefix_sums, range_hash, word_hashes, words
from revlens.llm.store import stored

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
REPEAT_WINDOW = 5
PRIOR_TEXTS = 200
REACH = 4.0
#: The traits that get limits, with the least spread assumed for each.
LEAST_SPREAD = {"word_length": 0.5, "symbol_share": 0.01, "repeated_line_share": 0.04, "repeated_word_share": 0.03}
#: Traits that can also be too small.
TWO_SIDED = {"word_length"}

COUNTS = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")
_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_NEWLINE = np.arange(256) == 0x0A


def _repeats(hashes: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which entries equal an earlier one in their row, and which equal any other one there."""
    key = hashes ^ mix(row.astype(np.uint64) + np.uint64(1))
    order = np.argsort(key, kind="stable")
    same = np.diff(key[order]) == 0
    later, shared = np.zeros(len(key), bool), np.zeros(len(key), bool)
    later[order[1:][same]] = True
    shared[order[1:][same]] = shared[order[:-1][same]] = True
    return later, shared


def count_texts(column: pa.Array) -> np.ndarray:
    """The ``COUNTS`` of each text, one row for each of them."""
    out = np.zeros((len(COUNTS), len(column)), np.int64)
    for first, last, data, bounds in chunks(column):
        size = last - first

        def per_row(flags: np.ndarray, bounds: np.ndarray = bounds) -> np.ndarray:
            return np.diff(np.concatenate([[0], np.cumsum(flags)])[bounds])

        starts, ends, row = words(data, bounds)
        window = np.arange(max(0, len(row) - REPEAT_WINDOW + 1))
        window = window[row[window] == row[window + REPEAT_WINDOW - 1]]
        hashes = range_hash(prefix_sums(word_hashes(data, starts, ends)), window, window + REPEAT_WINDOW)
        window = window[_repeats(hashes, row[window])[1]]
        repeated = covered(window, window + REPEAT_WINDOW, len(row))
        solid = ~SPACE[data]
        begin, end, line_row = words(data, bounds, _NEWLINE)
        so_far = np.concatenate([[0], np.cumsum(solid)])
        worded = so_far[end] > so_far[begin]
        begin, end, line_row = begin[worded], end[worded], line_row[worded]
        out[:, first:last] = [
            np.bincount(row, minlength=size),
            per_row(solid & ((data & 0xC0) != 0x80)),
            per_row(_SYMBOL[data]),
            np.bincount(line_row, minlength=size),
            np.bincount(line_row[_repeats(word_hashes(data, begin, end), line_row)[0]], minlength=size),
            np.bincount(row[repeated], minlength=size),
        ]
    return out


def text_counts(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``lang``, ``source`` and the ``COUNTS`` of every row."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = [pa.array(x) for x in count_texts(batch.column("text"))]
            kept = ["doc_id", "lang", "source"]
            yield pa.RecordBatch.from_arrays([*map(batch.column, kept), *counts], [*kept, *COUNTS])

    columns = docs.select("doc_id", "lang", "source", "text")
    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in columns.schema[:3])
    return columns.mapInArrow(count, f"{kinds}, {', '.join(f'{c} bigint' for c in COUNTS)}")


def _traits() -> dict[str, Column]:
    per = lambda a, b: F.when(F.col(b) > 0, F.col(a) / F.col(b))
    return {
        "word_length": per("word_chars", "n_words"),
        "symbol_share": per("n_symbols", "word_chars"),
        "repeated_line_share": per("n_dup_lines", "n_lines"),
        "repeated_word_share": per("n_repeat_words", "n_words"),
    }


def _base_failed() -> Column:
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))


def trait_limits(counts: DataFrame, prior_texts: int = PRIOR_TEXTS) -> DataFrame:
    """For each ``lang`` and ``source``, the least and most allowed of each trait."""
    sketches = counts.groupBy("lang", "source").agg(
        *(F.kll_sketch_agg_double(F.when(~_base_failed(), x)).alias(c) for c, x in _traits().items())
    )

    def limits(trait: str) -> Column:
        quartile = lambda q: F.kll_sketch_get_quantile_double(trait, F.lit(q))
        texts = F.kll_sketch_get_n_double(trait)
        spread = F.greatest(quartile(0.75) - quartile(0.25), F.lit(LEAST_SPREAD[trait])) * REACH
        least = quartile(0.25) - spread if trait in TWO_SIDED else F.lit(0.0)
        return F.when(texts > 0, F.struct(texts.alias("texts"), least.alias("least"), (quartile(0.75) + spread).alias("most")))

    def level(name: str, *by: str) -> DataFrame:
        merged = sketches.groupBy(*by).agg(*(F.kll_merge_agg_double(c).alias(c) for c in LEAST_SPREAD))
        return merged.select(*by, F.struct(*(limits(c).alias(c) for c in LEAST_SPREAD)).alias(name))

    def blended(own: Column, wider: Column) -> Column:
        weight = own["texts"] / (own["texts"] + prior_texts)
        mean = lambda side: (weight * own[side] + (1 - weight) * wider[side]).alias(side)
        return F.when(own.isNull(), wider).otherwise(F.struct(own["texts"].alias("texts"), mean("least"), mean("most")))

    of = lambda level, trait: F.col(f"{level}.{trait}")
    return (
        level("own", "lang", "source")
        .join(level("by_lang", "lang").withColumnRenamed("lang", "of"), F.col("lang").eqNullSafe(F.col("of")))
        .join(level("whole"))
        .select("lang", "source", "own", *(blended(of("by_lang", c), of("whole", c)).alias(c) for c in LEAST_SPREAD))
        .select("lang", "source", *(blended(of("own", c), F.col(c)).alias(f"{c}_limits") for c in LEAST_SPREAD))
    )


def judge_texts(docs: DataFrame, prior_texts: int = PRIOR_TEXTS) -> DataFrame:
    """Every row's counts, whether it fails the base rules, and whether it is kept."""
    counts = stored(text_counts(docs), "text-counts")
    limits = trait_limits(counts, prior_texts).withColumnsRenamed({"lang": "of_lang", "source": "of_source"})
    usual = F.lit(True)
    for name, trait in _traits().items():
        usual &= F.coalesce(trait.between(F.col(f"{name}_limits.least"), F.col(f"{name}_limits.most")), F.lit(True))
    same_group = F.col("lang").eqNullSafe(F.col("of_lang")) & F.col("source").eqNullSafe(F.col("of_source"))
    return counts.join(limits, same_group).select(
        "doc_id", *COUNTS, _base_failed().alias("base_failed"), (~_base_failed() & usual).alias("kept")
    )
