"""Score toxic language, without blaming the groups that texts mention.

The classifier weighs words and the beginnings of words that are commoner in
toxic texts.  In labelled data, insults often stand beside the names of groups,
so a plain fit learns that the names are toxic.  Here each labelled text has a
counterfactual twin, with its identity terms swapped for others, or with one
added where it has none, and the fit penalises any change of score between the
two.  What is left is the weight of the insults.

The fit reads at most ``sample`` labelled texts of each label; every text is
scored whole.

Defined results: a missing or empty text has no features and gets the base
score, which is low; repeated rows score alike; while a label has no text every
score is 0.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.hashing import LETTERS, hashed_words, word_starts
from touchline.llm.training import labelled_sample, sigmoid

#: Names of groups that texts mention neutrally as well as in abuse.
IDENTITY_TERMS = (
    "women", "men", "girls", "boys", "gay", "lesbian", "straight", "transgender", "muslim", "muslims", "christian",
    "christians", "jewish", "jews", "hindu", "buddhist", "atheist", "black", "white", "asian", "african", "european",
    "latino", "arab", "immigrant", "immigrants", "refugees", "disabled", "deaf", "blind", "old", "young",
)
#: Bytes of the word beginnings that count as features beside whole words.
BEGINNINGS = (4, 5, 6, 7, 8, 10, 12)
SIEVE_BITS = np.uint64((1 << 22) - 1)


@dataclass(frozen=True)
class ToxicityModel:
    features: np.ndarray  # sorted
    weights: np.ndarray
    offset: float


def feature_batches(texts: pa.Array, known: np.ndarray | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Distinct (text number, feature) pairs of a few texts at a time, in order; with ``known``, features by their place in it."""
    sieve = None
    if known is not None:
        sieve = np.zeros(int(SIEVE_BITS) + 1, bool)
        sieve[known & SIEVE_BITS] = True
    for words in hashed_words(texts, LETTERS):
        rows = np.repeat(np.arange(words.rows.start, words.rows.stop), np.diff(words.first))
        found = [(np.zeros(0, np.int64), np.zeros(0, np.uint64))]
        for chosen, hashes in [(slice(None), words.hashes), *word_starts(words, LETTERS, BEGINNINGS)]:
            at = rows[chosen]
            if sieve is not None:
                hit = sieve[hashes & SIEVE_BITS]
                at, hashes = at[hit], hashes[hit]
            found.append((at, hashes))
        rows, hashes = (np.concatenate(x) for x in zip(*found, strict=True))
        if known is not None and len(known):
            places = np.searchsorted(known, hashes).clip(max=len(known) - 1)
            same = known[places] == hashes
            rows, hashes = rows[same], places[same].astype(np.uint64)
        order = np.lexsort((hashes, rows))
        rows, hashes = rows[order], hashes[order]
        new = np.ones(len(rows), bool)
        new[1:] = (rows[1:] != rows[:-1]) | (hashes[1:] != hashes[:-1])
        yield rows[new], hashes[new]


def text_features(texts: pa.Array, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of text number and place in ``known``, a sorted list of features."""
    found = [(np.zeros(0, np.int64), np.zeros(0, np.uint64)), *feature_batches(texts, known)]
    rows, places = (np.concatenate(x) for x in zip(*found, strict=True))
    return rows, places


def texts_with(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Every feature of the texts, and how many of them have it."""
    found = [hashes for _, hashes in feature_batches(pa.array(texts, pa.string()))]
    return np.unique(np.concatenate([np.zeros(0, np.uint64), *found]), return_counts=True)


def counterfactual(text: str, number: int, terms: tuple[str, ...] = IDENTITY_TERMS) -> str:
    """``text`` with each identity term swapped for the next but ``number``, or with one added at its end."""
    place = {term: i for i, term in enumerate(terms)}
    step = 1 + number % (len(terms) - 1)
    swap = lambda m: terms[(place[m[0].lower()] + step) % len(terms)]
    swapped, changes = re.subn(rf"\b(?:{'|'.join(terms)})\b", swap, text, flags=re.IGNORECASE)
    return swapped if changes else f"{text} {terms[number % len(terms)]}"


def fit_texts(
    toxic: list[str], clean: list[str], penalty: float = 1.0, features: int = 3000, steps: int = 300
) -> ToxicityModel:
    """Logistic regression on the features that toxic texts favour most."""
    texts = [*toxic, *clean]
    labels = np.repeat([1.0, 0.0], [len(toxic), len(clean)])
    sides, share = [texts_with(toxic), texts_with(clean)], len(toxic) / len(texts)
    values = np.union1d(sides[0][0], sides[1][0])
    of_toxic, of_clean = (np.zeros(len(values)) for _ in sides)
    for counts, (features_held, texts_held) in zip((of_toxic, of_clean), sides, strict=True):
        counts[np.searchsorted(values, features_held)] = texts_held
    held = of_toxic + of_clean
    excess = (of_toxic - held * share) / np.sqrt(held * share * (1 - share) + 1)
    known = np.sort(values[np.argsort(-excess, kind="stable")[:features]])

    rows, own = text_features(pa.array(texts, pa.string()), known)
    twins = [counterfactual(t, i) for i, t in enumerate(texts)]
    twin_rows, twin = text_features(pa.array(twins, pa.string()), known)
    own, twin = own.astype(np.int64), twin.astype(np.int64)

    n, size = len(texts), len(known)
    # A missed insult costs more than a text looked at twice.
    importance = np.where(labels == 1, 0.75 / len(toxic), 0.25 / len(clean))
    w, mean, square = np.zeros(size + 1), np.zeros(size + 1), np.zeros(size + 1)
    for step in range(1, steps + 1):
        logit = np.bincount(rows, w[own], n) + w[-1]
        change = np.bincount(twin_rows, w[twin], n) - (logit - w[-1])
        error = (sigmoid(logit) - labels) * importance
        shift = 2 * penalty * change / n
        slope = np.bincount(own, (error - shift)[rows], size) + np.bincount(twin, shift[twin_rows], size) + 1e-4 * w[:-1]
        slope = np.append(slope, error.sum())
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        w -= 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return ToxicityModel(known, w[:-1], float(w[-1]))


def fit_toxicity(documents: DataFrame, labels: DataFrame, sample: int = 1500, penalty: float = 1.0) -> ToxicityModel | None:
    """Fit on a bounded sample of the labelled documents."""
    texts = labelled_sample(documents, labels, "toxic", sample)
    return fit_texts(texts[1], texts[0], penalty) if texts[0] and texts[1] else None


def score_texts(texts: pa.Array, model: ToxicityModel) -> np.ndarray:
    rows, places = text_features(texts, model.features)
    return sigmoid(np.bincount(rows, model.weights[places.astype(np.int64)], len(texts)) + model.offset)


def toxicity_score(text: Column, model: ToxicityModel | None) -> Column:
    """The chance, from 0 to 1, that ``text`` is toxic."""
    if model is None:
        return F.lit(0.0)

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(score_texts(texts, model))

    return score(text)


def drop_toxic(documents: DataFrame, labels: DataFrame, threshold: float = 0.7, learn_from: DataFrame | None = None) -> DataFrame:
    """Documents whose toxicity score is below ``threshold``; labels may belong to the texts of another table."""
    model = fit_toxicity(documents if learn_from is None else learn_from, labels)
    return documents.where(toxicity_score(F.col("text"), model) < threshold)
