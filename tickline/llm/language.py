"""Language identification by word frequencies, with shorter character n-grams for unseen words."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickline.llm.storage import read_table, write_table
from tickline.session import ship_package

UNKNOWN = "und"
WORDS = re.compile(r"[^\W\d_]+")
LONGEST_GRAM = 5


@dataclass(frozen=True)
class LanguageModel:
    """Rows of log-frequencies per language, and the row of each known word and character n-gram.

    coverage is the share of the training texts' words that the model knows as words.
    """

    languages: list[str]
    words: dict[str, int]
    grams: dict[str, int]
    log_frequencies: np.ndarray
    coverage: float = 0.0


def grams(word: str, n: int) -> list[str]:
    padded = f"<{word}>"
    return [padded[i:i + n] for i in range(len(padded) - n + 1)]


def frequencies(counted: DataFrame, key: str, languages: list[str], min_count: int) -> pd.DataFrame:
    """Log-frequency per language of every key seen at least ``min_count`` times."""
    per_language = [F.coalesce(F.sum(F.when(F.col("lang") == k, F.col("n"))), F.lit(0)).alias(f"n{i}") for i, k in enumerate(languages)]
    found = counted.groupBy(key).agg(F.sum("n").alias("n"), *per_language).where(F.col("n") >= min_count).drop("n").toPandas()
    counts = found.drop(columns=key).to_numpy(float)
    logs = np.log(counts + 0.5) - np.log(counts.sum(0) + 0.5 * (len(counts) + 1))
    return pd.DataFrame(logs, index=found[key])


def fit(labelled: DataFrame, docs_per_language: int = 1000, min_count: int = 2) -> LanguageModel:
    """Learn from (text, lang) rows with a language.

    Word counts come from a sample of about ``docs_per_language`` documents of
    each language, chosen by a hash of the text, which bounds the model however
    large the table is. Words seen fewer than ``min_count`` times only count
    through their n-grams.
    """
    known = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("text", "lang")
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}  # one row a language
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], {}, {}, np.zeros((0, 0)))
    share = F.create_map(*[x for k, n in sizes.items() for x in (F.lit(k), F.lit(min(1.0, docs_per_language / n)))])
    draw = F.pmod(F.xxhash64("text"), F.lit(1_000_003)) / 1_000_003
    words = known.where(draw < share[F.col("lang")]) \
                 .select("lang", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)"), F.lit(1))).alias("word"))
    counted = write_table(words.groupBy("word", "lang").agg(F.count(F.lit(1)).alias("n")), "language-words")

    padded = F.concat(F.lit("<"), "word", F.lit(">"))
    pieces = [F.transform(F.sequence(F.lit(1), F.char_length(padded) - n + 1), lambda i, n=n: F.substring(padded, i, F.lit(n)))
              for n in range(1, LONGEST_GRAM + 1)]
    pieces = [F.when(F.char_length(padded) >= n, p).otherwise(F.array()) for n, p in enumerate(pieces, 1)]
    parts = counted.select("lang", "n", F.explode(F.concat(*pieces)).alias("gram"))
    tables = [frequencies(counted, "word", languages, min_count)]
    tables += [frequencies(parts.where(F.char_length("gram") == n), "gram", languages, min_count) for n in range(1, LONGEST_GRAM + 1)]
    rows = pd.concat(tables)
    known_words = len(tables[0])
    times = counted.groupBy("word").agg(F.sum("n").alias("n"))
    coverage = times.agg(F.sum(F.when(F.col("n") >= min_count, F.col("n"))) / F.sum("n")).first()[0] or 0.0
    return LanguageModel(languages, dict(zip(rows.index[:known_words], range(known_words))),
                         dict(zip(rows.index[known_words:], range(known_words, len(rows)))), rows.to_numpy(np.float32), coverage)


class Scorer(dict):
    """Row number of each word's scores; unseen words are scored once and kept, up to ``capacity`` words."""

    def __init__(self, model: LanguageModel, capacity: int = 300_000):
        super().__init__()
        self.model, self.capacity = model, capacity
        self.scores = np.zeros((capacity, len(model.languages) + 1))  # the last column: how familiar the word is

    def __missing__(self, word: str) -> int:
        self[word] = at = len(self)
        self.scores[at] = self.score(word)
        return at

    def score(self, word: str) -> np.ndarray:
        """Log-frequency per language, and the part of the word that was known: 1 for a known word, else by its longest known n-grams."""
        if (known := self.model.words.get(word)) is not None:
            return np.append(self.model.log_frequencies[known], 1.0)
        for n in range(LONGEST_GRAM, 0, -1):
            found = [s for g in grams(word, n) if (s := self.model.grams.get(g)) is not None]
            if found:
                return np.append(self.model.log_frequencies[found].mean(0), n / LONGEST_GRAM * len(found) / len(grams(word, n)))
        return np.zeros(len(self.model.languages) + 1)

    def predict(self, text: str) -> tuple[str, float, float]:
        """The likeliest language, its share of the odds, and how familiar the text's words are on average."""
        words = WORDS.findall(text.lower())
        if not words or not self.model.languages:
            return UNKNOWN, 0.0, 0.0
        total = np.zeros(len(self.model.languages) + 1)
        for k in range(0, len(words), 50_000):
            if len(self) + 50_000 > self.capacity:
                self.clear()
            part = words[k:k + 50_000]
            total += self.scores[np.fromiter(map(self.__getitem__, part), np.int64, len(part))].sum(0)
        odds = np.exp(total[:-1] - total[:-1].max())
        return self.model.languages[int(odds.argmax())], float(odds.max() / odds.sum()), float(total[-1] / len(words))


def has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def detect(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` as a column ``doc`` of whole rows, with lang_pred, score (the best language's share of the odds)
    and familiar (how well the model knows the text's words, from 0 to 1).

    Each known word adds its log-frequency per language; an unseen word adds the
    mean of its longest n-grams that the model knows. ``und`` with score 0 is
    returned for a null or empty text, one without letters, or an untrained model.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)  # bounded by the training sample

    @F.pandas_udf("lang_pred string, score double, familiar double")
    def predicted(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        scorer = Scorer(shared.value)
        for texts in batches:
            yield pd.DataFrame([scorer.predict(t) for t in texts], columns=["lang_pred", "score", "familiar"])

    rows = docs.select(F.struct("*").alias("doc"), F.when(has_letter(F.col("text")), F.col("text")).otherwise("").alias("text"))
    return rows.select("doc", predicted("text").alias("found")).select("doc", "found.lang_pred", "found.score", "found.familiar")


def held_out(doc_id: Column) -> Column:
    """A quarter of the documents, chosen by id, that training leaves out."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document, learned from those not held out."""
    docs = read_table(spark, root, "documents")
    model = fit(docs.where(~held_out(F.col("doc_id"))))
    return detect(docs.select("doc_id", "text"), model) \
        .select("doc.doc_id", held_out(F.col("doc.doc_id")).alias("held_out"), "lang_pred", "score")


def keep_identified(docs: DataFrame, least_familiar: float = 0.3) -> DataFrame:
    """The documents, unchanged, whose language can be told.

    Those without a letter go, and so do those whose words are strange to the model: noise, and text
    in a script it never learned. That is when a text is less than ``least_familiar`` times as familiar as the
    training texts. If no document has a language to learn from, every document with a letter stays.
    """
    model = fit(docs)
    if not model.languages:
        return docs.where(has_letter(F.col("text")))
    told = (F.col("lang_pred") != UNKNOWN) & (F.col("familiar") >= least_familiar * model.coverage)
    return detect(docs, model).where(told).select("doc.*")
