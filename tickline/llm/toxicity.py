"""Toxicity by a chain of linear classifiers, each reading the earlier ones' probabilities."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickline.llm.storage import read_table
from tickline.session import ship_package

# Order of the chain: disordered writing is judged first, and its probability helps to judge toxicity.
CATEGORIES = ("low_quality", "toxic")
FEATURES = 1 << 18
STEM_LETTERS = 5
# Probability from which a document counts as toxic. Clean documents hardly reach it, and abuse in a language
# with few labelled examples often stays below one half.
THRESHOLD = 0.3
WORDS = re.compile(r"[^\W\d_]+")


class TermNumbers(dict):
    """Hashed feature numbers of a word and of its beginning, kept for the words seen lately."""

    def __missing__(self, word: str) -> int:
        both = [xxhash.xxh32_intdigest(t) % FEATURES for t in (word, "^" + word[:STEM_LETTERS])]
        value = self[word] = both[0] << 32 | both[1]
        return value

    def of(self, text: str) -> np.ndarray:
        """The distinct features of a whole text."""
        if len(self) > 400_000:
            self.clear()
        words = set(WORDS.findall(text.lower()))
        pairs = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
        return np.unique(np.concatenate([pairs >> 32, pairs & 0xFFFFFFFF])).astype(np.int32)


@dataclass
class LinearModel:
    """Weights of the hashed terms, of the earlier categories' probabilities, and the intercept."""

    terms: np.ndarray
    earlier: np.ndarray
    intercept: float

    def probability(self, terms: list[np.ndarray], earlier: np.ndarray) -> np.ndarray:
        found = np.array([self.terms[t].sum() for t in terms]) if terms else np.zeros(0)
        return 1 / (1 + np.exp(-np.clip(found + earlier @ self.earlier + self.intercept, -30, 30)))


def fit_linear(terms: list[np.ndarray], earlier: np.ndarray, labels: np.ndarray, steps: int = 80, rate: float = 0.3,
               sparsity: float = 2e-4) -> LinearModel:
    """Logistic regression with an L1 penalty, by gradient steps scaled per feature; most terms keep weight zero."""
    sizes = np.array([len(t) for t in terms])
    flat = np.concatenate([*terms, np.zeros(0, np.int32)])
    owner = np.repeat(np.arange(len(terms)), sizes)
    weights, squares = np.zeros(FEATURES + earlier.shape[1] + 1), np.full(FEATURES + earlier.shape[1] + 1, 1e-8)
    for _ in range(steps):
        inner = np.bincount(owner, weights[flat], len(terms)) + earlier @ weights[FEATURES:-1] + weights[-1]
        error = (1 / (1 + np.exp(-np.clip(inner, -30, 30))) - labels) / len(terms)
        slope = np.r_[np.bincount(flat, error[owner], FEATURES), earlier.T @ error, error.sum()]
        squares += slope ** 2
        step = rate / np.sqrt(squares)
        weights -= step * slope
        weights[:FEATURES] = np.sign(weights[:FEATURES]) * np.maximum(np.abs(weights[:FEATURES]) - step[:FEATURES] * sparsity, 0)
    return LinearModel(weights[:FEATURES], weights[FEATURES:-1], float(weights[-1]))


def fit_chain(terms: list[np.ndarray], labels: np.ndarray, folds: int = 3) -> list[LinearModel]:
    """One model per column of ``labels``, in order.

    Later models learn from out-of-fold probabilities of the earlier ones: each
    row's come from a model that never saw it, as new documents' will.
    """
    earlier, fold, models = np.zeros((len(terms), 0)), np.arange(len(terms)) % folds, []
    for k in range(labels.shape[1]):
        models.append(fit_linear(terms, earlier, labels[:, k]))
        if k + 1 < labels.shape[1]:
            unseen = np.zeros(len(terms))
            for f in range(folds):
                seen, rest = np.flatnonzero(fold != f), np.flatnonzero(fold == f)
                if len(seen) and len(rest):
                    part = fit_linear([terms[i] for i in seen], earlier[seen], labels[seen, k])
                    unseen[rest] = part.probability([terms[i] for i in rest], earlier[rest])
            earlier = np.c_[earlier, unseen]
    return models


def fit(docs: DataFrame, labels: DataFrame, categories: tuple[str, ...] = CATEGORIES, max_rows: int = 6_000) -> list[LinearModel]:
    """The chain's models, from ``labels`` (doc_id and a 0/1 column per category).

    Training uses a sample of about ``max_rows`` labelled documents, chosen by a
    hash of their id, so the fit needs the same time and memory on any corpus. Rows
    with a null label are left out; without any, there are no models.
    """
    ship_package(docs.sparkSession)
    known = labels.select("doc_id", *categories).dropna()
    share = min(1.0, max_rows / max(1, known.count()))
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) < share * 1_000_003)

    @F.pandas_udf("binary")
    def term_numbers(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        numbers = TermNumbers()
        for texts in batches:
            yield texts.map(lambda t: numbers.of(t or "").tobytes())

    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id") \
               .select("doc_id", term_numbers("text").alias("terms"), *categories).toPandas()  # the bounded sample
    if rows.empty:
        return []
    rows = rows.sort_values(["doc_id", "terms"])
    return fit_chain([np.frombuffer(t, np.int32) for t in rows["terms"]], rows[list(categories)].to_numpy(float))


def score(docs: DataFrame, models: list[LinearModel], categories: tuple[str, ...] = CATEGORIES) -> DataFrame:
    """``docs`` as a column ``doc`` of whole rows, with a probability ``p_<category>`` each; 0 if there are no models.

    Every text is read whole. A null or empty text gets the models' base rate.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(models)  # a fixed number of weights
    names = [f"p_{c}" for c in categories]

    @F.pandas_udf(", ".join(f"{n} double" for n in names))
    def probabilities(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        numbers = TermNumbers()
        for texts in batches:
            terms = [numbers.of(t or "") for t in texts]
            found = np.zeros((len(terms), 0))
            for model in shared.value:
                found = np.c_[found, model.probability(terms, found)]
            yield pd.DataFrame(found if shared.value else np.zeros((len(terms), len(names))), columns=names)

    return docs.select(F.struct("*").alias("doc"), probabilities("text").alias("p")).select("doc", "p.*")


def chain_labels(labels: DataFrame) -> DataFrame:
    return labels.select("doc_id", (1 - F.col("quality")).alias("low_quality"), "toxic")


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Every document's probabilities and whether it is toxic."""
    docs = read_table(spark, root, "documents")
    scored = score(docs.select("doc_id", "text"), fit(docs, chain_labels(read_table(spark, root, "labels"))))
    return scored.select("doc.doc_id", *(f"p_{c}" for c in CATEGORIES), (F.col("p_toxic") >= THRESHOLD).alias("toxic"))


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents, unchanged, that are not toxic."""
    return score(docs, fit(docs, chain_labels(labels))).where(F.col("p_toxic") < THRESHOLD).select("doc.*")
