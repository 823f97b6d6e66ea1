"""Near-duplicate documents by an exact Jaccard join on word n-grams.

Two texts link when their sets of n-grams overlap enough. Texts with equal sets count as one class.
Each class orders its n-grams from rare to frequent; classes that link must share one of the first
few, so the join meets only on those (prefix filter), and only where sizes (length filter) and the
places of the shared n-gram (positional filter) leave room for enough overlap. Counts per sixteenth
of the hash range then bound the overlap again (suffix filter) before the sets are compared.

What is wanted is which documents hang together, not every pair. So a class is first compared with one
other alone: of the smallest ids at its n-grams, the one it shares most of them with. Then come rounds
with a few pivots at each n-gram, until a round adds few links. By then a large group of near copies
hangs together, after some comparisons for each member. Last, all that is still apart is compared. No
pair is compared twice. Texts move only for pairs that pass every filter, and only one text of each pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kinrate.llm.hashing import mix, shingle_set
from kinrate.llm.text import in_slices, small_side, texts_by_id, written
from kinrate.operators.graph import connected_components
from kinrate.sources.tables import read_table

COUNTERS = 1 << 17  # counts of n-grams by hash; only their order of rarity rests on them
PARTS = 16
PIVOTS = 8  # classes at each n-gram that the others there are compared with, in one round
FEW = 0.05  # rounds end when one adds less than this share of the links; the rest is compared in full


@dataclass(frozen=True)
class Similarity:
    """N-grams of ``size`` words; texts link at a Jaccard similarity of ``percent`` or more."""

    size: int
    percent: int

    def least_overlap(self, total: Column) -> Column:
        """The overlap that two sets with ``total`` n-grams between them need."""
        return F.ceil(total * self.percent / (100 + self.percent) - 1e-9)

    def leave_room(self, nx: Column, xplace: Column, ny: Column, yplace: Column) -> Column:
        """Length and positional filter for sets of two sizes that share an n-gram at these places."""
        return ((F.least(nx, ny) * 100 >= F.greatest(nx, ny) * self.percent)
                & (F.least(nx - xplace, ny - yplace) >= self.least_overlap(nx + ny)))


def _class_key(shingles: np.ndarray) -> tuple[int, int]:
    """128 bits that stand for a set of n-grams."""
    if not len(shingles):
        return 0, 0
    both = [int(mix(shingles * np.uint64(m)).sum(dtype=np.uint64)) for m in (0xD6E8FEB86659FD93, 0xA0761D6478BD642F)]
    return tuple(b - (1 << 64) if b >> 63 else b for b in both)


def _classes(rows: DataFrame, size: int) -> DataFrame:
    """Per document: id, n, class (a, b) and how many n-grams lie in each part of the hash range.

    Rows with a null n hold counts of n-grams: b of them at counter a.
    """
    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNTERS, dtype=np.int64)
        for batch in in_slices(batches):
            sets = [shingle_set(t, size) for t in batch.column("text").to_pylist()]
            keys = [_class_key(s) for s in sets]
            if sets:
                counters = (np.concatenate(sets) % np.uint64(COUNTERS)).astype(np.int64)
                counts += np.bincount(counters, minlength=COUNTERS)
            parts = [np.bincount((s >> np.uint64(60)).astype(np.int64), minlength=PARTS) for s in sets]
            yield pa.RecordBatch.from_pydict({
                "id": batch.column("id"), "n": pa.array([len(s) for s in sets], pa.int64()),
                "a": pa.array([k[0] for k in keys], pa.int64()), "b": pa.array([k[1] for k in keys], pa.int64()),
                "parts": pa.array(parts, pa.list_(pa.int32()))})
        used = np.flatnonzero(counts)
        none = pa.nulls(len(used), pa.int64())
        yield pa.RecordBatch.from_pydict({"id": none, "n": none, "a": used, "b": counts[used],
                                              "parts": pa.nulls(len(used), pa.list_(pa.int32()))})

    return rows.mapInArrow(classify, "id long, n long, a long, b long, parts array<int>")


def _prefixes(rows: DataFrame, rarity: np.ndarray, like: Similarity) -> DataFrame:
    """Per document: id, n and its first n-grams from rare to frequent."""
    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            sizes, prefixes = [], []
            for text in batch.column("text").to_pylist():
                grams = shingle_set(text, like.size)
                n = len(grams)
                order = np.lexsort((grams, rarity[(grams % np.uint64(COUNTERS)).astype(np.int64)]))
                sizes.append(n)
                prefixes.append(grams[order[:n - (-(-like.percent * n // 100)) + 1]].view(np.int64))
            yield pa.RecordBatch.from_pydict({"id": batch.column("id"), "n": pa.array(sizes, pa.int32()),
                                              "grams": pa.array(prefixes, pa.list_(pa.int64()))})

    return rows.mapInArrow(first, "id long, n int, grams array<long>")


def _side(table: DataFrame, side: str) -> DataFrame:
    return table.toDF(*[side + c for c in table.columns])


def _close(pairs: DataFrame, classes: DataFrame, like: Similarity) -> DataFrame:
    """Length and suffix filter: the pairs (xid, yid) whose sets may overlap enough."""
    def total(parts: Column) -> Column:
        return F.aggregate(parts, F.lit(0), lambda t, v: t + v)

    known = classes.select("id", "parts")
    bound = total(F.zip_with("xparts", "yparts", lambda x, y: F.least(x, y)))
    return (pairs.join(_side(known, "x"), "xid").join(_side(known, "y"), "yid")
            .where(bound >= like.least_overlap(total(F.col("xparts")) + total(F.col("yparts"))))
            .drop("xparts", "yparts"))


def _apart(members: DataFrame, links: DataFrame) -> DataFrame:
    """The rows of ``members`` at n-grams where classes of several components meet.

    Adds the row's ``component`` and the ``least`` one at its n-gram.
    """
    labels = connected_components(links).withColumnRenamed("vertex", "id")
    labelled = members.join(labels, "id", "left").withColumn("component", F.coalesce("component", "id"))
    mixed = written(labelled.groupBy("gram").agg(F.min("component").alias("least"), F.max("component").alias("most"))
                    .where("least <> most").drop("most"), "near-mixed")
    return written(labelled.join(mixed, "gram"), "near-apart")


def _met_pivots(apart: DataFrame, like: Similarity, turn: int) -> DataFrame:
    """Pairs of a class (xid) and a pivot of another component (yid) that may link.

    Each ``turn`` has other pivots. They come first in an order that is the same at every n-gram, so
    classes that share many n-grams mostly share pivots too.
    """
    row = F.struct("id", "n", "place", "component").alias("row")
    firsts = [F.min(F.struct(F.xxhash64("id", F.lit(turn * PIVOTS + i)), row))["row"] for i in range(PIVOTS)]
    pivots = apart.groupBy("gram").agg(F.array_distinct(F.array(*firsts)).alias("pivots"))
    return (apart.join(pivots, "gram").withColumn("y", F.explode("pivots"))
            .where((F.col("component") != F.col("y.component"))
                   & like.leave_room(F.col("n"), F.col("place"), F.col("y.n"), F.col("y.place")))
            .select(F.col("id").alias("xid"), F.col("y.id").alias("yid")).distinct())


def _compared(pairs: DataFrame, rows: DataFrame, like: Similarity) -> DataFrame:
    """Whether each of the pairs (xid, yid) links, by their whole sets: (src, dst, linked)."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, y = None, None
        for batch in in_slices(batches):
            linked = []
            for xtext, ytext in zip(batch.column("xtext").to_pylist(), batch.column("ytext").to_pylist()):
                if y is None or ytext != last:
                    last, y = ytext, shingle_set(ytext, like.size)
                x = shingle_set(xtext, like.size)
                shared = len(np.intersect1d(x, y, assume_unique=True))
                linked.append(shared * 100 >= (len(x) + len(y) - shared) * like.percent)
            yield pa.RecordBatch.from_pydict({"src": batch.column("xid"), "dst": batch.column("yid"),
                                              "linked": pa.array(linked, pa.bool_())})

    near = written(pairs, "near-pairs")
    x = rows.withColumnsRenamed({"id": "xid", "text": "xtext"}).join(small_side(near), "xid")
    y = (rows.withColumnsRenamed({"id": "yid", "text": "ytext"})
         .join(small_side(near.select("yid").distinct()), "yid", "left_semi"))
    return written(x.join(y, "yid").select("xid", "yid", "xtext", "ytext")
                   .mapInArrow(compare, "src long, dst long, linked boolean"), "near-compared")


def _new(pairs: DataFrame, compared: DataFrame) -> DataFrame:
    """The pairs not compared yet, each once, with the larger id first."""
    return (pairs.select(F.greatest("xid", "yid").alias("xid"), F.least("xid", "yid").alias("yid")).distinct()
            .join(compared.select(F.col("src").alias("xid"), F.col("dst").alias("yid")), ["xid", "yid"], "left_anti"))


def near_duplicate_groups(docs: DataFrame, like: Similarity, id_col: str = "doc_id",
                          text_col: str = "text") -> DataFrame:
    """Per row: the id, ``n_shingles`` and ``component_id``, the smallest id reachable by links.

    Words are compared with A-Z lower-cased. A text with fewer words than an n-gram counts as one
    n-gram; null texts and texts without words have none, link with nothing and are their own
    component. Ids are whole numbers; rows without an id have no component. Repeated rows each give
    a row; other columns are ignored.
    """
    rows = texts_by_id(docs, id_col, text_col).withColumn("id", F.col("id").cast("long"))
    made = written(_classes(rows, like.size), "near-classes")
    known = made.where("n IS NOT NULL")
    rarity = np.zeros(COUNTERS, dtype=np.int64)
    for r in made.where("n IS NULL").groupBy("a").agg(F.sum("b").alias("b")).collect():
        rarity[r["a"]] = r["b"]
    classes = written(known.where("n > 0 AND id IS NOT NULL").groupBy("a", "b")
                      .agg(F.min("id").alias("id"), F.first("parts").alias("parts")), "near-classes")

    # One document of each class takes part. N-grams that only one class has are left behind here.
    prefixes = written(_prefixes(rows, rarity, like).join(small_side(classes.select("id")), "id", "left_semi"),
                       "near-prefixes")
    grams = prefixes.select("id", "n", F.posexplode("grams").alias("place", "gram"))
    shared = written(grams.groupBy("gram").agg(F.min("id").alias("pivot"), F.max("id").alias("other"))
                     .where("pivot <> other").drop("other"), "near-shared")
    members = written(grams.join(shared, "gram"), "near-members")

    # First, every class against its best pivot.
    met = (members.where("id <> pivot").groupBy(F.col("id").alias("xid"), F.col("pivot").alias("yid"))
           .agg(F.count(F.lit(1)).alias("grams")))
    best = _close(met, classes, like).groupBy("xid").agg(F.max_by("yid", "grams").alias("yid"))
    compared = _compared(best, rows, like)
    apart, turn, added, links = members.drop("pivot"), 0, 1, 0
    while added > FEW * links:
        apart = _apart(apart.drop("component", "least"), compared.where("linked"))
        more = _compared(_new(_close(_met_pivots(apart, like, turn), classes, like), compared), rows, like)
        compared, turn, added = compared.unionByName(more), turn + 1, more.where("linked").count()
        links = compared.where("linked").count()
    apart = _apart(apart.drop("component", "least"), compared.where("linked"))

    # Then, at each n-gram, all classes of different components against each other.
    x, y = apart.where("component <> least").alias("x"), apart.alias("y")
    rest = (x.join(y, (F.col("x.gram") == F.col("y.gram")) & (F.col("y.component") < F.col("x.component"))
                   & like.leave_room(F.col("x.n"), F.col("x.place"), F.col("y.n"), F.col("y.place")))
            .select(F.col("x.id").alias("xid"), F.col("y.id").alias("yid")).distinct())
    compared = compared.unionByName(_compared(_new(_close(rest, classes, like), compared), rows, like))
    labels = connected_components(compared.where("linked"))

    groups = (classes.select("a", "b", F.col("id").alias("vertex")).join(labels, "vertex", "left")
              .select("a", "b", F.coalesce("component", "vertex").alias("component_id")))
    linked = known.where("n > 0 AND id IS NOT NULL").join(groups, ["a", "b"])
    alone = known.where("n = 0 OR id IS NULL").withColumn("component_id", F.col("id"))
    return (linked.unionByName(alone, allowMissingColumns=True)
            .select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
                    "component_id"))


def drop_near_duplicates(docs: DataFrame, like: Similarity, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each group of near-duplicates, the one with the smallest id.

    Rows without an id stay. Columns are unchanged.
    """
    groups = near_duplicate_groups(docs, like, id_col, text_col)
    dropped = written(groups.where(F.col(id_col) != F.col("component_id")).select(id_col).distinct(), "near-dropped")
    return docs.join(small_side(dropped), id_col, "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 90% of their three-word sequences, directly or by a chain."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"), Similarity(size=3, percent=90))
