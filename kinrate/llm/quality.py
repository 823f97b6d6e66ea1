"""Document quality from rules that vote, weighed by accuracies estimated without labels.

Each rule looks at a few text statistics and votes *good*, *bad* or abstains. Expectation-
maximisation over the counts of all vote patterns in the corpus estimates how often each rule is
right; a document's posterior probability of being good combines its votes with those accuracies.
So one odd statistic does not reject a text, and an unreliable rule loses its weight.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kinrate.llm.text import in_slices, texts_by_id
from kinrate.session import materialize
from kinrate.sources.tables import read_table

WINDOW = 8
SYMBOLS = "#*$%&|<>"
WHITE_SPACE = " \t\n\v\f\r"
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words",
              "n_upper_words", "n_short_words", "n_echo_words", "n_marks")


def words_in_repeated_windows(hashes: np.ndarray, window: int = WINDOW) -> int:
    """How many words lie in a window of ``window`` words that occurs twice or more."""
    n = len(hashes) - window + 1
    if n < 2:
        return 0
    keys = np.zeros(n, dtype=np.uint64)
    for j in range(window):
        keys = keys * np.uint64(0x9E3779B97F4A7C15) + hashes[j:j + n]
    ordered = np.sort(keys)
    if not (ordered[1:] == ordered[:-1]).any():
        return 0
    _, place, counts = np.unique(keys, return_inverse=True, return_counts=True)
    edges = np.zeros(len(hashes) + 1, dtype=np.int64)
    starts = np.flatnonzero(counts[place] > 1)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + window, -1)
    return int((np.cumsum(edges) > 0).sum())


def text_statistics(text: str | None) -> tuple[int, ...]:
    """The values named in ``STATISTICS`` for one whole text; null counts as empty."""
    if not text:
        return (0,) * len(STATISTICS)
    raw = text.encode("utf-8")
    words = raw.split()  # bytes split at ASCII white space only
    n = len(words)
    lines = [line for line in raw.split(b"\n") if line.strip()]
    hashes = np.fromiter(map(hash, words), dtype=np.int64, count=n).view(np.uint64)
    lengths = np.fromiter(map(len, words), dtype=np.int64, count=n)
    return (n,
            len(text) - sum(map(text.count, WHITE_SPACE)),
            sum(map(text.count, SYMBOLS)),
            len(lines),
            len(lines) - len(set(lines)),
            words_in_repeated_windows(hashes),
            sum(map(bytes.isupper, words)),
            int((lengths <= 3).sum()),
            int((hashes[1:] == hashes[:-1]).sum()),
            text.count("!") + text.count("?"))


@F.arrow_udf(T.StructType([T.StructField(name, T.LongType()) for name in STATISTICS]))
def _statistics(texts: pa.Array) -> pa.Array:
    rows = [text_statistics(t) for part in in_slices([texts]) for t in part.to_pylist()]
    columns = np.array(rows, dtype=np.int64).reshape(-1, len(STATISTICS)).T
    return pa.StructArray.from_arrays([pa.array(c) for c in columns], STATISTICS)


def _share(part: str, whole: str) -> Column:
    return F.col(part) / F.greatest(F.col(whole), F.lit(1))


def votes() -> dict[str, Column]:
    """The rules: 1 votes good, -1 votes bad, 0 abstains.

    Each defect has a rule that votes bad or abstains, so sound values elsewhere can't outvote it
    by their number; ``prose`` alone speaks for a text.
    """
    def bad_above(value: Column, limit: float) -> Column:
        return F.when(value > limit, -1).otherwise(0)

    mean_length = _share("word_chars", "n_words")
    short = _share("n_short_words", "n_words")
    symbols = _share("n_symbols", "word_chars")
    marks = _share("n_marks", "n_words")
    return {
        "symbols": bad_above(symbols, 0.06),
        "capitals": bad_above(_share("n_upper_words", "n_words"), 0.4),
        "echoes": bad_above(_share("n_echo_words", "n_words"), 0.2),
        "repeats": bad_above(_share("n_repeat_words", "n_words"), 0.3),
        "lines": bad_above(_share("n_dup_lines", "n_lines"), 0.4),
        "marks": bad_above(marks, 0.4),
        "word_length": F.when((mean_length < 2) | (mean_length > 14), -1).otherwise(0),
        "prose": F.when(short.between(0.15, 0.7) & (symbols < 0.03) & (marks < 0.2), 1).otherwise(0),
    }


@dataclass(frozen=True)
class VoteModel:
    """How often each rule's votes are right."""

    accuracy: dict[str, float]

    def posterior(self, vote_columns: dict[str, Column]) -> Column:
        """The probability that a document with these votes is good; one half without votes."""
        score = F.lit(0.0)
        for name, vote in vote_columns.items():
            a = self.accuracy[name]
            score = score + vote * F.lit(math.log(a / (1 - a)))
        return 1 / (1 + F.exp(-score))


def estimate_accuracies(patterns: np.ndarray, counts: np.ndarray, names: list[str],
                        rounds: int = 100) -> VoteModel:
    """Expectation-maximisation over distinct vote patterns (rows) and their counts.

    Both classes start out equally likely, so that the verdict follows the votes and not how rare
    bad texts are. A rule that others often contradict loses its weight; rules are taken to be
    better than chance, which settles which class is "good". ``smoothing`` made-up votes keep a
    rule that rarely meets others near its starting accuracy.
    """
    smoothing, start = 10.0, 0.8
    accuracy = np.full(len(names), start)
    cast = (np.abs(patterns) * counts[:, None]).sum(axis=0)
    for _ in range(rounds if len(patterns) else 0):
        good = 1 / (1 + np.exp(-(patterns @ np.log(accuracy / (1 - accuracy)))))
        right = np.where(patterns > 0, good[:, None], np.where(patterns < 0, 1 - good[:, None], 0.0))
        accuracy = ((right * counts[:, None]).sum(axis=0) + smoothing * start) / (cast + smoothing)
        accuracy = np.clip(accuracy, 0.55, 0.99)
    return VoteModel(dict(zip(names, map(float, accuracy))))


def fit_votes(statistics: DataFrame) -> VoteModel:
    """Estimate the rules' accuracies from all rows of ``statistics`` (columns ``STATISTICS``).

    Only counts of distinct vote patterns reach the driver: at most 3 to the power of the number
    of rules, whatever the corpus holds. Texts without words don't take part.
    """
    rules = votes()
    rows = (statistics.where(F.col("n_words") > 0).select(*[v.alias(k) for k, v in rules.items()])
            .groupBy(*rules).count().collect())
    patterns = np.array([[r[k] for k in rules] for r in rows], dtype=float).reshape(-1, len(rules))
    return estimate_accuracies(patterns, np.array([r["count"] for r in rows], dtype=float), list(rules))


def judged(statistics: DataFrame, model: VoteModel) -> DataFrame:
    """``statistics`` with ``base_failed``, ``p_good`` and ``kept``."""
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return (statistics
            .withColumn("base_failed", failed)
            .withColumn("p_good", model.posterior(votes()))
            .withColumn("kept", ~F.col("base_failed") & (F.col("p_good") >= 0.5)))


def score_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: the id, the text statistics, ``base_failed``, ``p_good`` and ``kept``.

    ``base_failed`` marks texts of under 20 words or with over 30% of their words in repeated
    8-word windows; they are never kept. Null and empty texts have no words and so fail.
    Repeated rows each give a row; other columns of ``docs`` are ignored.
    """
    statistics = materialize(texts_by_id(docs, id_col, text_col)
                             .select(F.col("id"), _statistics("text").alias("s")).select("id", "s.*"))
    return judged(statistics, fit_votes(statistics)).withColumnRenamed("id", id_col)


def keep_good_documents(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that ``score_quality`` would keep, with their columns unchanged.

    The texts are read twice, once to fit the votes and once to judge, instead of being stored or
    shuffled in between.
    """
    columns = [F.col(f"row.`{c}`") for c in docs.columns]
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                       _statistics(F.col(text_col).cast("string")).alias("s"))
    model = fit_votes(rows.select("s.*"))
    return judged(rows.select("row", "s.*"), model).where("kept").select(*columns)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality statistics and verdict of every document."""
    scored = score_quality(read_table(spark, data_dir, "documents"))
    return scored.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "p_good")
