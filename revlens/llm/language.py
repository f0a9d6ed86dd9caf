"""Language identification with hyperdimensional letter profiles.

Every letter of every script has a random vector of +1 and -1, which follows from its code
point. A group of three letters is the product of its letters' vectors, each rotated by its
position; a text or a language is the sum over all its groups. A text gets the language
whose sum its own is most similar to.

As sums are linear, a text's similarity to a language is the sum of its groups'
similarities, which each task works out once for every group it meets. Everything that
isn't a letter is a gap, and one gap stands for any number of them.

A text is read whole, however long; repeated rows are judged each by itself.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm.arrays import chunks, mix

DIMENSIONS = 1024
UNKNOWN = "und"
#: Bits that hold any code point.
LETTER_BITS = np.uint64(21)
#: Groups whose vectors are made at a time, and groups that a task remembers.
MANY_GROUPS = 4096
MOST_GROUPS = 1 << 20


@cache
def _letter_of_code_point() -> np.ndarray:
    """The lower-case letter of every code point; 0 for what isn't a letter."""
    return np.array([ord(chr(i).lower()[0]) if chr(i).isalpha() else 0 for i in range(0x110000)], np.uint32)


def _letter_vectors(letters: np.ndarray) -> np.ndarray:
    """One row of bits for each letter; a set bit stands for -1."""
    seeds = letters.astype(np.uint64)[:, None] * np.uint64(DIMENSIONS) + np.arange(DIMENSIONS // 64, dtype=np.uint64)
    return np.unpackbits(mix(mix(seeds + np.uint64(1))).view(np.uint8), axis=1)


def group_vectors(groups: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
    """The vectors of letter groups, ``MANY_GROUPS`` rows at a time; products of signs are exclusive ors of bits."""
    mask = (np.uint64(1) << LETTER_BITS) - np.uint64(1)
    for i in range(0, len(groups), MANY_GROUPS):
        part = slice(i, i + MANY_GROUPS)
        bits = 0
        for place in range(3):
            letters, number = np.unique(groups[part] >> (LETTER_BITS * np.uint64(place)) & mask, return_inverse=True)
            bits = bits ^ np.roll(_letter_vectors(letters), place, axis=1)[number]
        yield part, 1 - 2 * bits.astype(np.float32)


def letter_groups(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Rows from, up to, and the row and letters of each group of three (a gap may be one of them)."""
    for first, last, data, bounds in chunks(column):
        letters = _letter_of_code_point()[np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)]
        lead = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[bounds]
        row = np.repeat(np.arange(last - first), np.diff(lead))
        keep = np.ones(len(letters), bool)  # one gap stands for any number of them
        keep[1:] = (letters[1:] > 0) | (letters[:-1] > 0) | (row[1:] != row[:-1])
        letters, row = letters[keep], row[keep]
        # A gap before and after each text makes groups of single letters, too.
        edge = np.searchsorted(row, np.arange(last - first + 1))
        at = np.arange(len(letters)) + 1 + 2 * row
        padded = np.zeros(len(letters) + 2 * (last - first), np.uint64)
        padded[at] = letters
        rows = np.repeat(np.arange(last - first), np.diff(edge) + 2)
        group = (padded[:-2] << LETTER_BITS | padded[1:-1]) << LETTER_BITS | padded[2:]
        whole = (rows[:-2] == rows[2:]) & (padded[1:-1] > 0)
        yield first, last, rows[:-2][whole], group[whole]


class _Similarities:
    """Similarity of letter groups to each profile, worked out once for each group."""

    def __init__(self, profiles: np.ndarray):
        self.profiles = profiles.T.astype(np.float32)
        self.groups = np.zeros(0, np.uint64)
        self.known = np.zeros((0, len(profiles)), np.float32)

    def of(self, groups: np.ndarray) -> np.ndarray:
        """One row for each of ``groups``, which must be sorted and different."""
        new = np.setdiff1d(groups, self.groups, assume_unique=True)
        if len(self.groups) + len(new) > MOST_GROUPS:
            self.groups, self.known, new = self.groups[:0], self.known[:0], groups
        if len(new):
            found = np.concatenate([vectors @ self.profiles for _, vectors in group_vectors(new)])
            together = np.concatenate([self.groups, new])
            order = np.argsort(together)
            self.groups, self.known = together[order], np.concatenate([self.known, found])[order]
        return self.known[np.searchsorted(self.groups, groups)]


@dataclass(frozen=True)
class LanguageProfiles:
    """Languages, and the direction of each one's sum of vectors."""

    languages: list[str]
    directions: np.ndarray


def learn_languages(docs: DataFrame) -> LanguageProfiles:
    """Profiles of all non-null ``lang`` values of ``docs``, from all their texts."""

    def bundles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            names, number = np.unique(batch.column("lang").to_numpy(zero_copy_only=False).astype(str), return_inverse=True)
            counted = []
            for first, last, row, group in letter_groups(batch.column("text")):
                different, place = np.unique(group, return_inverse=True)
                counts = np.bincount(place * len(names) + number[first:last][row], minlength=len(different) * len(names))
                counted.append((different, counts.reshape(-1, len(names))))
            if not counted:
                continue
            groups, place = np.unique(np.concatenate([x for x, _ in counted]), return_inverse=True)
            counts = np.zeros((len(groups), len(names)))
            np.add.at(counts, place, np.concatenate([x for _, x in counted]))
            total = np.zeros((len(names), DIMENSIONS))
            for part, vectors in group_vectors(groups):
                total += counts[part].T @ vectors
            for name, of_batch in zip(names, total, strict=True):
                sums[str(name)] = sums.get(str(name), 0) + of_batch
        for name, total in sums.items():
            yield pa.RecordBatch.from_pydict(
                {"lang": [name] * DIMENSIONS, "place": np.arange(DIMENSIONS), "value": np.rint(total).astype(np.int64)}
            )

    known = docs.select("lang", "text").where("lang is not null")
    sums = known.mapInArrow(bundles, "lang string, place bigint, value bigint").groupBy("lang", "place")
    rows = sums.agg(F.sum("value").alias("value")).orderBy("lang", "place").toArrow()
    directions = rows["value"].to_numpy().reshape(-1, DIMENSIONS).astype(np.float64)
    directions /= np.linalg.norm(directions, axis=1, keepdims=True) + 1e-9
    return LanguageProfiles(rows["lang"].to_pylist()[::DIMENSIONS], directions)


def identify_languages(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score``, the share of all similarity that the language has.

    A null text or one without a letter gets ``und`` and 0, as do all where nothing was learned.
    """
    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*profiles.languages, UNKNOWN], object)
        similarities = _Similarities(profiles.directions)
        for batch in batches:
            best = np.full(batch.num_rows, len(names) - 1)
            score = np.zeros(batch.num_rows)
            for first, last, row, group in letter_groups(batch.column("text")) if len(names) > 1 else ():
                different, place = np.unique(group, return_inverse=True)
                near = np.array([np.bincount(row, x[place], last - first) for x in similarities.of(different).T])
                near = np.maximum(near, 1e-9)
                known = np.bincount(row, minlength=last - first) > 0
                best[first:last] = np.where(known, near.argmax(axis=0), len(names) - 1)
                score[first:last] = np.where(known, near.max(axis=0) / near.sum(axis=0), 0)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(names[best], pa.string()), pa.array(score)],
                ["doc_id", "lang_pred", "score"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(identify, f"doc_id {kind}, lang_pred string, score double")
