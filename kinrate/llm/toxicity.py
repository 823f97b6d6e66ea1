"""Toxicity categories predicted one after the other by a chain of linear models.

Each category has a logistic model over the presence of telling words. A later model also sees the
probabilities of the categories before it. While training, these come from models that did not see
the document (out-of-fold), so a later model learns how far to trust an earlier one on new texts.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kinrate.llm.text import texts_by_id
from kinrate.session import materialize
from kinrate.sources.tables import read_table

MAX_LABELLED = 20_000  # labelled documents used for training
MAX_WORDS = 120  # telling words
FOLDS = 4
SEVERE_WORDS = 3  # different telling words in a severely toxic document
WORD = re.compile(r"[^\W_]+")


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 0.5, steps: int = 15) -> np.ndarray:
    """Weights, the intercept last, of a ridge-penalised logistic regression by Newton's method."""
    x = np.hstack([x, np.ones((len(x), 1))])
    ridge = np.diag([penalty] * (x.shape[1] - 1) + [1e-3])
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + ridge
        step = np.linalg.solve(hessian, x.T @ (p - y) + ridge @ w)
        w -= step
        if np.abs(step).max() < 1e-6:
            break
    return w


def predict_logistic(x: np.ndarray, w: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x @ w[:-1] + w[-1], -30, 30)))


@dataclass(frozen=True)
class ToxicityChain:
    """Telling words, the categories in their order, and each category's weights."""

    words: list[str]
    categories: list[str]
    weights: list[np.ndarray]

    def features(self, texts: list[str | None]) -> np.ndarray:
        place = {w: i for i, w in enumerate(self.words)}
        x = np.zeros((len(texts), len(self.words)))
        for row, text in enumerate(texts):
            for word in place.keys() & set(WORD.findall((text or "").lower())):
                x[row, place[word]] = 1
        return x

    def predict(self, texts: list[str | None]) -> np.ndarray:
        """A probability per text and category."""
        x = self.features(texts)
        for w in self.weights:
            x = np.hstack([x, predict_logistic(x, w)[:, None]])
        return x[:, len(self.words):]


def fit_chain(words: list[str], x: np.ndarray, labels: dict[str, np.ndarray], folds: int = FOLDS) -> ToxicityChain:
    """Fit the chain on the presence of ``words`` (``x``) and a 0/1 label per category."""
    fold = np.arange(len(x)) % folds
    weights = []
    for y in labels.values():
        weights.append(fit_logistic(x, y))
        unseen = np.zeros(len(x))
        for k in range(folds):
            unseen[fold == k] = predict_logistic(x[fold == k], fit_logistic(x[fold != k], y[fold != k]))
        x = np.hstack([x, unseen[:, None]])
    return ToxicityChain(words, list(labels), weights)


def train_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   max_labelled: int = MAX_LABELLED, max_words: int = MAX_WORDS) -> ToxicityChain:
    """Train on at most ``max_labelled`` labelled documents, chosen by a hash of their id.

    ``labels`` has the id and ``toxic`` (0 or 1; rows with a null are left out). The categories are
    ``toxic`` and then ``severe``: toxic with at least ``SEVERE_WORDS`` different telling words.
    Without labels the chain knows no words and calls nothing toxic.
    """
    chosen = (labels.where(F.col("toxic").isNotNull() & F.col(id_col).isNotNull())
              .groupBy(F.col(id_col).alias("id")).agg(F.max("toxic").cast("int").alias("toxic"))
              .orderBy(F.xxhash64("id"), "id").limit(max_labelled))
    words = F.array_distinct(F.split(F.lower(F.coalesce("text", F.lit(""))), r"[^\p{L}\p{N}]+"))
    sample = materialize(texts_by_id(docs, id_col, text_col).join(F.broadcast(chosen), "id")
                         .select("id", "toxic", words.alias("words")))
    n, n_toxic = sample.agg(F.count(F.lit(1)), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    lift = F.log((F.col("bad") + 0.5) / (n_toxic + 1)) - F.log((F.col("n") - F.col("bad") + 0.5) / (n - n_toxic + 1))
    telling = [r["word"] for r in
               (sample.select("toxic", F.explode("words").alias("word")).where("word <> ''")
                .groupBy("word").agg(F.sum("toxic").alias("bad"), F.count(F.lit(1)).alias("n"))
                .where((F.col("bad") >= 5) & (lift > 1.5))
                .orderBy((lift * F.sqrt("bad")).desc(), "word").limit(max_words).collect())]
    if not telling:
        return ToxicityChain([], ["toxic", "severe"], [np.array([-30.0]), np.array([0.0, -30.0])])
    rows = (sample.select("id", "toxic", F.array_intersect("words", F.array(*map(F.lit, telling))).alias("words"))
            .orderBy("id").collect())
    place = {w: i for i, w in enumerate(telling)}
    x = np.zeros((len(rows), len(telling)))
    for i, r in enumerate(rows):
        x[i, [place[w] for w in r["words"]]] = 1
    toxic = np.array([r["toxic"] for r in rows], dtype=float)
    return fit_chain(telling, x, {"toxic": toxic, "severe": toxic * (x.sum(axis=1) >= SEVERE_WORDS)})


def score_toxicity(docs: DataFrame, chain: ToxicityChain, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: the id, a probability ``p_<category>`` for each category, and ``toxic``.

    ``toxic`` is true from a probability of one half. Null and empty texts hold no words, which is
    no sign of toxicity. Repeated rows each give a row; other columns are ignored.
    """
    names = [f"p_{c}" for c in chain.categories]

    @F.pandas_udf(T.StructType([T.StructField(n, T.DoubleType()) for n in names]))
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(chain.predict(texts.tolist()), columns=names)

    return (texts_by_id(docs, id_col, text_col).select("id", predict("text").alias("p"))
            .select(F.col("id").alias(id_col), "p.*").withColumn("toxic", F.col("p_toxic") >= 0.5))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document, by models trained on the labelled ones."""
    docs = read_table(spark, data_dir, "documents")
    return score_toxicity(docs, train_toxicity(docs, read_table(spark, data_dir, "labels")))
