"""Toxicity scores from weak supervision.

1. Terms (words and word beginnings) that toxic texts hold far more often are
   drawn from labelled texts. Each is a voter of its own, which votes if a text
   holds it. Pattern voters vote on exclamation marks and on capitals.
2. A generative label model sees the votes, not the labels. It estimates how
   often each voter votes in either class, and which voters err together, by
   expectation-maximisation. Voters that err together, such as a word and its
   beginning, count less. It gives each text the chance to be toxic.
3. A linear classifier on term rates is trained on these chances and scores
   every text.

Labels serve to choose and calibrate the voters, and to tell how common toxic
texts are. At most about ``SAMPLE_TEXTS`` of each class are used, so a rare class is learned
too; step 3 scores whole texts and needs no labels.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seismolake.llm.ragged import NO_LETTER, SubstringHashes, fold_case, map_pieces, mix, owners, repeats, word_spans

SAMPLE_TEXTS = 10_000
TERMS = 256
#: Lengths in bytes of the word beginnings that count as terms, besides whole words.
BEGINNINGS = (4, 5, 6, 7, 8)
#: Toxic texts that a term must occur in, to be drawn.
LEAST_TEXTS = 4
#: Voters that correlate more than this within the classes, such as a word and its beginning, count as one.
SAME_VOICE = 0.7
#: How many rows of each class the rates weigh that voters have on labelled texts.
MEASURED_ROWS = 100
#: How many times as often toxic texts must hold a term as others.
LEAST_LIFT = 5


def _terms(data: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashed terms and the text of each, first whole words, then beginnings by length."""
    data = fold_case(data)
    starts, ends, before = word_spans(data, bounds, NO_LETTER)
    owner, hashes = owners(before), SubstringHashes(data)
    yield hashes.of(starts, ends), owner
    for size in BEGINNINGS:
        longer = ends - starts > size
        yield mix(hashes.of(starts[longer], starts[longer] + size), 50), owner[longer]


def _term_counts(data: np.ndarray, bounds: np.ndarray, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How often each text holds each of the sorted ``terms``, and its number of words."""
    texts = len(bounds) - 1
    counts, words = np.zeros(texts * len(terms), np.int64), None
    for values, owner in _terms(data, bounds):
        words = np.bincount(owner, minlength=texts) if words is None else words
        place = np.minimum(np.searchsorted(terms, values), len(terms) - 1)
        hit = terms[place] == values
        counts += np.bincount(owner[hit] * len(terms) + place[hit], minlength=len(counts))
    return counts.reshape(texts, len(terms)), words


def _features(counts: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Hits per hundred words by term, bounded, and the same over all terms."""
    rates = np.minimum(100 * counts / (words[:, None] + 20), 3)
    return np.hstack([rates, np.minimum(rates.sum(axis=1, keepdims=True), 10), np.ones((len(counts), 1))])


def _chances(odds: np.ndarray, prior: float) -> np.ndarray:
    """Log odds as chances, shifted by what makes their mean the prior."""
    low, high = -40.0, 40.0
    for _ in range(50):
        shift = (low + high) / 2
        chance = 1 / (1 + np.exp(-np.clip(odds + shift, -30, 30)))
        low, high = (shift, high) if chance.mean() < prior else (low, shift)
    return chance


def label_model(votes: np.ndarray, prior: float, measured: np.ndarray | None = None, rounds: int = 30) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """What voters of unknown quality say about each row, found from their votes.

    ``votes`` holds 1 where a voter calls a row positive and 0 where it abstains;
    ``prior`` is the share of positive rows. Returns each row's chance to be
    positive, how often each voter votes on positive and on other rows, and how
    voters correlate within the two. Voters start out alike, or from rates that
    were ``measured`` on known rows; these go on to count like ``MEASURED_ROWS`` more
    rows of each class. Then chances, rates and correlations are estimated in
    turns. Voters that say the same share their weight.
    """
    known = 0 if measured is None else MEASURED_ROWS
    first = np.repeat([[0.2], [0.02]], votes.shape[1], axis=1) if measured is None else measured
    sides = np.clip(first, 1e-3, 1 - 1e-3)
    apart = votes - votes.mean(axis=0)
    spread = apart.T @ apart
    for _ in range(rounds):
        scale = np.sqrt(np.diag(spread).clip(1e-9))
        correlation = np.clip(spread / scale / scale[:, None], -1, 1)
        weight = 1 / np.where(correlation > SAME_VOICE, correlation, 0).sum(axis=1).clip(1)
        chance = _chances(votes @ (weight * np.log(sides[0] / sides[1])), prior)
        both = chance, 1 - chance
        sides = np.clip([(own @ votes + known * rate + 0.5) / (own.sum() + known + 1) for own, rate in zip(both, first, strict=True)], 1e-3, 1 - 1e-3)
        spread = sum((votes * own[:, None]).T @ votes - own.sum() * np.outer(side, side) for own, side in zip(both, sides, strict=True))
    return chance, sides, correlation


def fit_linear(features: np.ndarray, chance: np.ndarray, steps: int = 12, penalty: float = 0.05) -> np.ndarray:
    """Logistic regression on soft labels by Newton's method."""
    weights = np.zeros(features.shape[1])
    for _ in range(steps):
        guess = 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))
        slope = features.T @ (guess - chance) + penalty * weights
        bend = (features * (guess * (1 - guess) + 1e-6)[:, None]).T @ features + penalty * np.eye(len(weights))
        weights -= np.linalg.solve(bend, slope)
    return weights


def _fitted(labelled: DataFrame) -> tuple[np.ndarray, np.ndarray] | None:
    """Terms and weights of the classifier; None if the labels don't hold both classes."""

    def count_terms(rows: pa.RecordBatch, data: np.ndarray, bounds: np.ndarray) -> pa.RecordBatch:
        toxic, found = rows.column(1).to_numpy(), []
        for values, owner in _terms(data, bounds):
            _, later = repeats(mix(values + mix(owner, 51)))
            found.append(np.stack([values[~later], toxic[owner[~later]].astype(np.uint64)]))
        values, labels = np.hstack(found)
        terms, place = np.unique(values, return_inverse=True)
        hits = np.bincount(place, labels, minlength=len(terms)).astype(np.int64)
        return pa.RecordBatch.from_arrays(
            [pa.array(terms.view(np.int64)), pa.array(hits), pa.array(np.bincount(place, minlength=len(terms)))], names=["term", "toxic", "texts"]
        )

    totals = labelled.agg(F.sum("toxic"), F.count("*")).first()
    positive, total = totals[0] or 0, totals[1]
    if not 0 < positive < total:
        return None
    sums = map_pieces(labelled, "text", count_terms, "term bigint, toxic bigint, texts bigint").groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("texts").alias("texts"))
    lift = F.log((F.col("toxic") / positive) / ((F.col("texts") - F.col("toxic") + 0.5) / (total - positive)))
    best = sums.where(F.col("toxic") >= LEAST_TEXTS).withColumn("gain", F.col("toxic") * lift).where(lift >= float(np.log(LEAST_LIFT))).orderBy(F.desc("gain"), "term").limit(TERMS).collect()
    if not best:
        return None
    terms = np.sort(np.array([row["term"] for row in best], np.int64).view(np.uint64))

    def count_drawn(rows: pa.RecordBatch, data: np.ndarray, bounds: np.ndarray) -> pa.RecordBatch:
        counts, words = _term_counts(data, bounds, terms)
        marks, capitals = (np.diff(np.append(0, np.cumsum(own))[bounds]) for own in (data == 33, (data >= 65) & (data <= 90)))
        packed = [row.tobytes() for row in counts.astype("<i4")]
        patterns = (10 * marks > words, capitals > 2 * words)
        return pa.RecordBatch.from_arrays([rows.column(1), pa.array(words), *map(pa.array, patterns), pa.array(packed, pa.binary())], names=["toxic", "words", "marks", "capitals", "counts"])

    rows = map_pieces(labelled, "text", count_drawn, "toxic int, words bigint, marks boolean, capitals boolean, counts binary").toPandas()
    counts = np.frombuffer(b"".join(rows["counts"]), "<i4").reshape(len(rows), len(terms))
    votes = np.hstack([counts > 0, rows[["marks", "capitals"]].to_numpy()]).astype(float)
    toxic = rows["toxic"].to_numpy() > 0
    chance, _, _ = label_model(votes, positive / total, np.stack([votes[toxic].mean(axis=0), votes[~toxic].mean(axis=0)]))
    return terms, fit_linear(_features(counts, rows["words"].to_numpy()), chance)


def score_toxicity(df: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """How likely each text is toxic, learned from ``labels`` (``key`` and ``toxic``, 0 or 1).

    Returns ``key``, ``score`` (0 to 1) and ``predicted`` (1 from 0.5 on), one
    row for each input row. Null and empty texts are scored as texts without
    words. Of repeated labels the highest counts; rows with a null in either
    column are not used. If the labels don't hold both classes, all scores are 0.
    """
    labels = labels.select(key, (F.col("toxic") > 0).cast("int").alias("toxic")).dropna().groupBy(key).agg(F.max("toxic").alias("toxic"))
    shares = {row["toxic"]: min(1.0, SAMPLE_TEXTS / row["count"]) for row in labels.groupBy("toxic").count().collect()}
    share = F.when(F.col("toxic") == 1, shares.get(1, 1.0)).otherwise(shares.get(0, 1.0))
    sample = labels.where(F.pmod(F.xxhash64(key), F.lit(1_000_000)) < share * 1_000_000)
    # The sample has a bound, so its keys may be broadcast to the texts.
    model = _fitted(df.select(key, F.col(text).alias("text")).join(F.broadcast(sample), key).select("text", "toxic"))
    if model is not None:
        # The last weight is the same for all texts. It makes up for classes that were sampled unlike.
        model[1][-1] -= np.log(shares[1] / shares[0])

    def work(rows: pa.RecordBatch, data: np.ndarray, bounds: np.ndarray) -> pa.RecordBatch:
        score = np.zeros(len(bounds) - 1)
        if model is not None:
            score = 1 / (1 + np.exp(-np.clip(_features(*_term_counts(data, bounds, model[0])) @ model[1], -30, 30)))
        return pa.RecordBatch.from_arrays([rows.column(0), pa.array(score), pa.array((score >= 0.5).astype(np.int32))], names=[key, "score", "predicted"])

    return map_pieces(df.select(key, text), text, work, f"`{key}` {df.schema[key].dataType.simpleString()}, score double, predicted int")
