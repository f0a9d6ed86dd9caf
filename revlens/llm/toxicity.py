"""Toxicity scores learned by weak supervision.

Words and word beginnings that are far more common in toxic than in other
labelled texts, counted over all of them, become voters. A generative label model estimates, by
expectation maximization, how often each voter speaks up in toxic and in clean
texts and how voters depend on each other, so that ten spellings of one insult
don't count as ten witnesses. A logistic regression is then trained on the label
model's posteriors and scores every text. Both are fitted on a bounded sample of the
labelled texts, in which every voter has its say.

Repeated rows are scored each by itself, and a text is read whole, however long. Null and empty texts have no votes and get the score of a text without toxic
words. Without labelled texts of both kinds, every text scores the known share
of toxic ones, or 0 where there are no labels.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm.arrays import chunks, lower, prefix_sums, range_hash, words
from revlens.llm.store import stored

MAX_LABELLED = 8000
STEM_BYTES = 5
#: Columns of the voters' correlations that are worked out at a time.
COLUMNS = 512
#: Squared correlations up to this, divided by the number of texts, arise by chance.
CHANCE = 10
#: What a given label adds to the evidence for its class, as log odds.
LABEL_EVIDENCE = 3.0

#: Everything but ASCII letters and the bytes of other letters separates words.
_NOT_LETTER = ~np.isin(np.arange(256), [*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)])


@dataclass(frozen=True)
class ToxicityModel:
    """Sorted hashes of the voters' words and word beginnings, and the classifier's weights.

    ``speaking`` is the weight of the logarithm of one plus the number of them in a text.
    """

    voters: np.ndarray = field(default_factory=lambda: np.zeros(0, np.uint64))
    weights: np.ndarray = field(default_factory=lambda: np.zeros(0))
    intercept: float = -40.0
    speaking: float = 0.0


def _terms(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Rows from, up to, and for each word of them its row and its two hashes: word and beginning."""
    for first, last, data, bounds in chunks(column):
        data = lower(data)
        starts, ends, row = words(data, bounds, _NOT_LETTER)
        sums = prefix_sums(data.astype(np.uint64) + np.uint64(1))
        whole = range_hash(sums, starts, ends)
        stem = ~range_hash(sums, starts, np.minimum(starts + STEM_BYTES, ends))
        yield first, last, row, np.stack([whole, stem])


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many toxic and clean texts each term occurs, added up for stretches of texts."""
    for batch in batches:
        toxic = batch.column("toxic").to_numpy()
        for first, last, row, terms in _terms(batch.column("text")):
            size = np.uint64(last - first)
            for kind in terms:
                names, place = np.unique(kind, return_inverse=True)
                pairs = np.unique(place.astype(np.uint64) * size + row.astype(np.uint64))
                bad = toxic[first:last][pairs % size] == 1
                place = (pairs // size).astype(np.int64)
                counts = [np.bincount(place[x], minlength=len(names)) for x in (bad, ~bad)]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (names.view(np.int64), *counts)], ["term", "toxic", "clean"])


def _votes(column: pa.Array, voters: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Rows from, up to, and the row and number of each voter that speaks up there."""
    for first, last, row, terms in _terms(column):
        pairs = []
        for kind in terms if len(voters) else ():
            at = np.minimum(np.searchsorted(voters, kind), len(voters) - 1)
            hit = voters[at] == kind
            pairs.append(np.unique(row[hit] * len(voters) + at[hit]))
        pairs = np.concatenate([*pairs, np.zeros(0, np.int64)]).astype(np.int64)
        yield first, last, pairs // max(len(voters), 1), pairs % max(len(voters), 1)


def label_model(votes: np.ndarray, labels: np.ndarray, tolerance: float = 1e-4) -> np.ndarray:
    """Posterior probability that each row is toxic, from 0/1 votes (rows x voters) and 0/1 ``labels``.

    Only voters that speak count as evidence; where none does, that silence is a
    vote of its own, with rates learned like the others'. A voter that moves
    together with others within a class has its evidence divided by the number of
    voters it amounts to. The given label is one more witness, who may err.
    """
    votes = np.hstack([votes, ~votes.any(axis=1, keepdims=True)])
    known = LABEL_EVIDENCE * (2 * labels - 1) + np.log(labels.mean() / (1 - labels.mean()))
    posterior = np.where(labels == 1, 0.9, 0.01)
    while True:
        rates, together, classes = [], np.zeros(votes.shape[1]), np.zeros(votes.shape[1])
        for weight in (posterior, 1 - posterior):
            total = weight.sum() + 1e-9
            rates.append((weight @ votes + 0.5) / (total + 1))
            centred = (votes - weight @ votes / total) * np.sqrt(weight)[:, None]
            norm = np.linalg.norm(centred, axis=0)
            # Who never speaks in a class doesn't depend on anyone there.
            classes += norm > 1e-6
            centred /= np.where(norm > 1e-6, norm, np.inf)
            for i in range(0, len(together), COLUMNS):
                square = np.square(centred.T @ centred[:, i : i + COLUMNS])
                together[i : i + COLUMNS] += np.where(square > CHANCE / total, square, 0).sum(axis=0)
        amounts_to = np.maximum(together / np.maximum(classes, 1), 1)
        amounts_to[-1] = 1  # Where all are silent, nobody else gives evidence.
        logit = known + votes @ (np.log(rates[0] / rates[1]) / amounts_to)
        new = 1 / (1 + np.exp(-np.clip(logit, -40, 40)))
        if np.abs(new - posterior).mean() < tolerance:
            return new
        posterior = (posterior + new) / 2


def logistic_regression(x: np.ndarray, y: np.ndarray, ridge: float = 0.5) -> tuple[np.ndarray, float]:
    """Weights and intercept by Newton's method; ``y`` holds probabilities."""
    x = np.hstack([x, np.ones((len(x), 1))])
    penalty = np.full(x.shape[1], ridge)
    penalty[-1] = 1e-3
    w = np.zeros(x.shape[1])

    def loss(w: np.ndarray) -> float:
        z = x @ w
        return float(np.sum(np.logaddexp(0, z) - y * z) + penalty @ (w * w) / 2)

    now = loss(w)
    while True:
        p = 1 / (1 + np.exp(-x @ w))
        gradient = x.T @ (p - y) + penalty * w
        step = np.linalg.solve((x * (p * (1 - p) + 1e-9)[:, None]).T @ x + np.diag(penalty), gradient)
        size = 1.0
        while (new := loss(w - size * step)) > now and size > 1e-6:
            size /= 2
        if now - new < 1e-6 * max(1.0, now):
            return w[:-1], float(w[-1])
        w, now = w - size * step, new


def find_voters(labelled: DataFrame) -> np.ndarray:
    """Sorted hashes of all terms that mark toxic texts more surely than chance could explain.

    ``labelled`` has ``text`` and ``toxic``, 0 or 1. Chance, over as many terms as there are, reaches
    about the logarithm of their number.
    """
    counts = labelled.select("text", F.col("toxic").cast("int").alias("toxic"))
    counts = counts.mapInArrow(_count_terms, "term bigint, toxic bigint, clean bigint").groupBy("term")
    counts = stored(counts.agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")), "terms")
    share = F.lit(labelled.agg(F.avg("toxic")).first()[0])
    count, rate = F.col("toxic") + F.col("clean"), F.col("toxic") / (F.col("toxic") + F.col("clean"))
    rate = F.least(F.greatest(rate, F.lit(1e-9)), F.lit(1 - 1e-9))
    divergence = rate * F.log(rate / share) + (1 - rate) * F.log((1 - rate) / (1 - share))
    sure = counts.where((rate > (1 + share) / 2) & (count * divergence > F.log(F.lit(counts.count()))))
    return np.sort(sure.select("term").toArrow()["term"].to_numpy().view(np.uint64))


def learn_toxicity(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> ToxicityModel:
    """Train on the texts that ``labels`` (``doc_id``, ``toxic`` 0 or 1) marks.

    All of them choose the voters. At most about ``max_labelled``, chosen by a hash of their
    id, fit the label model and the classifier.
    """
    labels = labels.select("doc_id", "toxic").where("toxic in (0, 1) and doc_id is not null").distinct()
    texts = docs.select("doc_id", "text")
    # Labels may grow with the documents, so neither side is broadcast: this costs the same share of the input at any size.
    labelled = texts.join(labels.hint("merge"), "doc_id")
    count, share = labelled.agg(F.count("*"), F.avg("toxic")).first()
    if not 0 < (share or 0) < 1:
        share = share or 0.0
        return ToxicityModel(intercept=float(np.clip(np.log((share + 1e-17) / (1 - share + 1e-17)), -40, 40)))
    voters = find_voters(labelled)
    chosen = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(1_000_000 * min(1, max_labelled / count))

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            said = []
            for first, last, row, voter in _votes(batch.column("text"), voters):
                order = np.argsort(row, kind="stable")
                said += np.split(voter[order], np.searchsorted(row[order], np.arange(1, last - first)))
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(said, pa.list_(pa.int64()))], ["toxic", "voters"])

    sample = texts.join(labels.where(chosen), "doc_id").select(F.col("toxic").cast("int").alias("toxic"), "text")
    sample = sample.mapInArrow(vote, "toxic int, voters array<bigint>").toArrow()
    said, toxic = sample["voters"].combine_chunks(), sample["toxic"].to_numpy()
    if not 0 < toxic.sum() < len(toxic):
        return ToxicityModel(intercept=float(np.log(share / (1 - share))))
    votes = np.zeros((len(said), len(voters)))
    votes[np.repeat(np.arange(len(said)), said.value_lengths()), said.flatten()] = 1
    # How many speak has a weight of its own, so that voters who are rare in the sample count, too.
    traits = np.hstack([votes, np.log1p(votes.sum(axis=1, keepdims=True))])
    weights, intercept = logistic_regression(traits, label_model(votes, toxic))
    return ToxicityModel(voters, weights[:-1], intercept, float(weights[-1]))


def _scores(column: pa.Array, model: ToxicityModel) -> np.ndarray:
    out = np.full(len(column), model.intercept)
    for first, last, row, voter in _votes(column, model.voters) if len(model.voters) else ():
        out[first:last] += np.bincount(row, model.weights[voter], last - first)
        out[first:last] += model.speaking * np.log1p(np.bincount(row, minlength=last - first))
    return 1 / (1 + np.exp(-np.clip(out, -40, 40)))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher: more likely toxic) of every row."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array(_scores(batch.column("text"), model))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), scores], ["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, score double")


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that score below ``threshold``, with all their columns."""
    place = docs.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(_scores(batch.column(place), model) < threshold))

    return docs.mapInArrow(keep, docs.schema)
