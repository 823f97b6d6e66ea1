"""Importance resampling: draw the documents that look most like a target text collection.

Words and word pairs are hashed into buckets. A bucket's *gain* is the logarithm of how much more
often the target uses it than the corpus does; a document's weight is the mean gain of its
features. Weights plus Gumbel noise, taken in descending order, are a weighted draw without
replacement. The lowest score still drawn is found by bisection: each step counts the stored scores
on one side of a number, so no job sorts the corpus. Only drawn rows are ordered, for their ranks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import islice, pairwise
from math import floor, log
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kinrate.llm.text import written
from kinrate.sources.tables import read_table

BUCKETS = 10_000
GAIN_UNIT = 1000  # gains, weights and scores are whole thousandths
SLICE = 1 << 16  # features hashed at a time, so that long texts need no more memory than short ones

# Lower-cases A-Z and turns every other ASCII character that is neither letter nor digit into a space.
_TO_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32
                  for b in range(256))


def text_words(text: str | None) -> list[bytes]:
    """The words of one whole text as UTF-8: runs of ASCII letters and digits and of all characters beyond ASCII."""
    return (text or "").encode("utf-8").translate(_TO_WORDS).split()


def feature_buckets(words: list[bytes]) -> Iterator[np.ndarray]:
    """The buckets of all words, then of all pairs of neighboring words, in arrays of limited length."""
    checksums = map(crc32, words)
    pairs = (crc32(b" " + second, crc32(first)) for first, second in pairwise(words))
    for features in (checksums, pairs):
        while len(part := np.fromiter(islice(features, SLICE), dtype=np.int64)):
            yield part % BUCKETS


def bucket_counts(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """How many features of all texts fall into each bucket.

    Every task sums its own texts first, so at most ``BUCKETS`` rows per task are shuffled and
    ``BUCKETS`` numbers reach the driver.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BUCKETS, dtype=np.int64)
        for batch in batches:
            for text in batch.column(0).to_pylist():
                for buckets in feature_buckets(text_words(text)):
                    counts += np.bincount(buckets, minlength=BUCKETS)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict({"bucket": used, "n": counts[used]})

    rows = (docs.select(F.col(f"`{text_col}`").cast("string")).mapInArrow(count, "bucket long, n long")
            .groupBy("bucket").agg(F.sum("n").alias("n")).collect())
    counts = np.zeros(BUCKETS, dtype=np.int64)
    for row in rows:
        counts[row["bucket"]] = row["n"]
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Per bucket, the logarithm of its share in the target over its share in the corpus, one feature added to each."""
    corpus_size, target_size = int(corpus.sum()) + BUCKETS, int(target.sum()) + BUCKETS
    return np.array([floor(GAIN_UNIT * log((t + 1) * corpus_size / ((s + 1) * target_size)))
                     for s, t in zip(corpus.tolist(), target.tolist())], dtype=np.int64)


def gumbel_noise(key: Column, seed: int) -> Column:
    """Noise in whole thousandths that depends on ``seed`` and ``key`` alone, so a rerun draws the same rows."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256), 1, 8)
    share = (F.conv(digits, 16, 10).cast("double") + 0.5) / float(1 << 32)
    return F.floor(-GAIN_UNIT * F.log(-F.log(share)))


def score_documents(docs: DataFrame, gains: np.ndarray, seed: int = 7, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """(id, n_words, n_features, weight, score) per row; texts without words have weight 0."""
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column("text").to_pylist():
                words = text_words(text)
                n = max(2 * len(words) - 1, 0)
                total = sum(int(gains[buckets].sum()) for buckets in feature_buckets(words))
                rows.append((len(words), n, total // n if n else 0))
            n_words, n_features, weights = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), *(pa.array(c, pa.int64()) for c in (n_words, n_features, weights))],
                names=["id", "n_words", "n_features", "weight"])

    rows = docs.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{text_col}`").cast("string").alias("text"))
    return (rows.mapInArrow(weigh, "id long, n_words long, n_features long, weight long")
            .withColumn("score", F.col("weight") + gumbel_noise(F.col("id"), seed)))


def bisect(low: int, high: int, reached: Callable[[int], bool]) -> int:
    """The smallest number in ``low..high`` that ``reached`` accepts; it must accept ``high``."""
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if reached(middle) else (middle + 1, high)
    return low


def highest_scores(scores: DataFrame, size: int) -> Column:
    """The condition that picks the ``size`` highest scores, ties going to the smaller ``tie``.

    ``scores`` is a stored table with the whole numbers ``score`` and ``tie``. Each step is one exact
    count over it. Rows alike in both are picked together, so repeated rows can exceed ``size``.
    """
    if size <= 0:
        return F.lit(False)
    ends = scores.agg(F.min("score").alias("low"), F.max("score").alias("high")).first()
    # Counting down from the highest score: the first one at which enough rows are reached.
    cutoff = -bisect(-ends["high"], -ends["low"], lambda s: scores.where(F.col("score") >= -s).count() >= size)
    tied = scores.where(F.col("score") == cutoff)
    missing = size - scores.where(F.col("score") > cutoff).count()
    ties = tied.agg(F.min("tie").alias("low"), F.max("tie").alias("high"), F.count("*").alias("n")).first()
    last = ties["high"]
    if missing < ties["n"]:
        last = bisect(ties["low"], ties["high"], lambda i: tied.where(F.col("tie") <= i).count() >= missing)
    return (F.col("score") > cutoff) | ((F.col("score") == cutoff) & (F.col("tie") <= last))


def ranked(rows: DataFrame, order: list[Column], job: str) -> DataFrame:
    """``rows`` with their ``rank`` from 1 in the given order.

    The rows are dealt to tasks by ranges of the order and sorted there. A rank is the place in its
    range plus the number of rows in earlier ranges, one number per task.
    """
    place = F.monotonically_increasing_id()  # the task in the upper bits, the row's place in it below
    dealt = (written(rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_place", place), job)
             .withColumn("_task", F.shiftright("_place", 33)))
    earlier = Window.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    starts = dealt.groupBy("_task").count().select("_task", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_before"))
    rank = F.col("_before") + F.col("_place").bitwiseAND(F.lit((1 << 33) - 1)) + 1
    return dealt.join(F.broadcast(starts), "_task").withColumn("rank", rank).drop("_task", "_place", "_before")


def resample(docs: DataFrame, target: DataFrame, percent: int = 25, min_words: int = 20, seed: int = 7,
             id_col: str = "doc_id", text_col: str = "text", target_text_col: str = "text") -> DataFrame:
    """Draw ``percent`` of the documents with ``min_words`` or more, those most like ``target`` first.

    Returns a row per row of ``docs``: the id, ``n_features``, ``weight``, ``score`` and ``rank``, from
    1 for the first row drawn and null for rows not drawn. Ids must be whole numbers; a null id ties
    after all others. Null, empty and short texts are scored but never drawn. Long texts are read
    whole. Repeated rows each have a row and compete each for themselves. Other columns are ignored.
    Scores are written once to the session's shared folder.
    """
    gains = bucket_gains(bucket_counts(docs, text_col), bucket_counts(target, target_text_col))
    scores = written(score_documents(docs, gains, seed, id_col, text_col)
                     .withColumn("tie", F.coalesce("id", F.lit((1 << 63) - 1))), "resampling-scores")
    candidates = scores.where(F.col("n_words") >= min_words)
    size = percent * candidates.count() // 100
    drawn = (F.col("n_words") >= min_words) & highest_scores(candidates, size)
    winners = ranked(scores.where(drawn), [F.col("score").desc(), F.col("tie")], "resampling-ranks")
    rank = F.when(F.col("rank") <= size, F.col("rank"))  # repeated rows at the cutoff can be too many
    return (winners.withColumn("rank", rank)
            .unionByName(scores.where(~drawn).withColumn("rank", F.lit(None).cast("long")))
            .select(F.col("id").alias(id_col), "n_features", "weight", "score", "rank"))


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quarter of the documents, drawn by their likeness to the benchmark's texts."""
    return resample(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
