"""How the sources of each language differ in their vocabulary, and by which terms.

Texts consist of few different chunks between white space, so a corpus is tokenized by its chunks.
Each task counts the chunks of its documents; every globally distinct chunk is cut into terms once,
and the terms are joined back to the counts. A document that holds a term in several chunks
(``well``, ``well-known``) still counts once for it.

Sources are compared by a chi-square-like distance of their term shares, in whole numbers of a
billionth, so results are exact and don't depend on the order of summation.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import nsmallest

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kinrate.llm.text import join_groups, small_side, written
from kinrate.sources.tables import read_table

TERM = r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+"  # letters, and all characters beyond ASCII
NO_LETTERS = "".join(c for c in map(chr, range(128)) if not c.isalpha())
BLOCK_BYTES = 16 << 20  # of text; a longer text is a block of its own
UNIT = 1_000_000_000
TOP = 10


def _blocks(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The batch in blocks: runs of rows with at most ``BLOCK_BYTES`` of text each."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(ends):
        before = ends[start - 1] if start else 0
        end = max(int(np.searchsorted(ends, before + BLOCK_BYTES, side="right")), start + 1)
        yield batch.slice(start, end - start)
        start = end


def _count_chunks(block: pa.RecordBatch, number: int, min_docs: int) -> pa.RecordBatch:
    """Per chunk, language and source of one block: its occurrences and the documents that hold it."""
    langs, sources = (block.column(c).dictionary_encode() for c in ("lang", "source"))
    lang, source = langs.indices.to_numpy(), sources.indices.to_numpy()
    order = np.lexsort((source, lang))  # documents are numbered by language and source
    place = np.empty(len(order), dtype=np.int64)
    place[order] = np.arange(len(order))
    chunks = pc.ascii_split_whitespace(pc.ascii_lower(block.column("text")))
    doc = pc.list_parent_indices(chunks).to_numpy()
    words = pc.ascii_trim(chunks.flatten(), characters=NO_LETTERS).dictionary_encode()
    uses, n = np.unique(words.indices.to_numpy().astype(np.int64) * len(order) + place[doc], return_counts=True)
    chunk, doc = np.divmod(uses, max(len(order), 1))
    lang, source = lang[order][doc], source[order][doc]
    new = np.ones(len(uses), dtype=bool)
    new[1:] = (chunk[1:] != chunk[:-1]) | (lang[1:] != lang[:-1]) | (source[1:] != source[:-1])
    rows = np.flatnonzero(new)
    n_docs = np.diff([*rows, len(uses)])
    listed = np.where(n_docs < min_docs, n_docs, 0)
    return pa.RecordBatch.from_pydict({
        "block": np.full(len(rows), number),
        "lang": langs.dictionary.take(pa.array(lang[rows])),
        "source": sources.dictionary.take(pa.array(source[rows])),
        "chunk": words.dictionary.take(pa.array(chunk[rows])),
        "n": np.add.reduceat(n, rows) if len(rows) else rows,
        "n_docs": n_docs,
        "docs": pa.ListArray.from_arrays(pa.array(np.cumsum([0, *listed]), pa.int32()),
                                         pa.array(doc[np.repeat(listed > 0, n_docs)].astype(np.int32)))})


def chunk_counts(docs: DataFrame, min_docs: int) -> DataFrame:
    """(block, lang, source, chunk, n, n_docs, docs) of texts with ``lang`` and ``source``.

    Chunks are lower-cased and lose the signs around them. ``docs`` names the chunk's documents
    within the block, if there are fewer than ``min_docs``.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for block in _blocks(batch):
                yield _count_chunks(block, number, min_docs)
                number += 1

    return docs.select("lang", "source", "text").mapInArrow(
        count, "block long, lang string, source string, chunk string, n long, n_docs long, docs array<int>")


def _matching(rows: DataFrame, wanted: DataFrame, keys: list[str]) -> DataFrame:
    """Leave out most of the ``rows`` whose keys are not ``wanted``, by hashes; a few others may stay."""
    ids = small_side(wanted.select(F.xxhash64(*keys).alias("_id")).distinct())
    return rows.withColumn("_id", F.xxhash64(*keys)).join(ids, "_id", "left_semi").drop("_id")


def term_counts(docs: DataFrame, min_docs: int = 10) -> DataFrame:
    """(lang, term, counts): the occurrences by source of every term in ``min_docs`` or more documents of its language.

    The documents of a term's chunks, summed up, are the most it can have; those of its most common
    chunk in each source are the least. Only terms with ``min_docs`` in between need their documents
    compared one by one.
    """
    chunks = written(chunk_counts(docs, min_docs), "divergence-chunks")
    distinct = (chunks.groupBy("chunk", "lang", "source").agg(F.sum("n").alias("n"), F.sum("n_docs").alias("n_docs"))
                .groupBy("chunk").agg(F.collect_list(F.struct("lang", "source", "n", "n_docs")).alias("uses")))
    terms = written(distinct.select("chunk", "uses", F.explode(F.regexp_extract_all("chunk", F.lit(TERM), F.lit(0)))
                                    .alias("term")).select("chunk", "term", F.inline("uses")), "divergence-terms")
    frequent = (terms.groupBy(F.xxhash64("lang", "term").alias("_id")).agg(F.sum("n_docs").alias("most"))
                .where(F.col("most") >= min_docs).select("_id"))
    counted = written(
        terms.withColumn("_id", F.xxhash64("lang", "term")).join(small_side(frequent), "_id", "left_semi")
        .groupBy("lang", "term", "source")
        .agg(F.sum("n").alias("n"), F.sum("n_docs").alias("most"), F.max("n_docs").alias("least"))
        .groupBy("lang", "term").agg(F.sum("most").alias("most"), F.sum("least").alias("least"),
                                     F.collect_list(F.struct("source", "n")).alias("counts"))
        .where(F.col("most") >= min_docs), "divergence-counts")
    doubtful = counted.where(F.col("least") < min_docs)
    parts = written(_matching(terms, doubtful, ["lang", "term"]).select("lang", "term", "chunk").distinct()
                    .join(doubtful, ["lang", "term"], "left_semi"), "divergence-doubtful")
    confirmed = (_matching(chunks, parts, ["lang", "chunk"]).join(parts, ["lang", "chunk"])
                 .select("lang", "term", "block", F.explode("docs").alias("doc")).distinct()
                 .groupBy("lang", "term").count().where(F.col("count") >= min_docs))
    return (counted.where(F.col("least") >= min_docs)
            .unionByName(doubtful.join(confirmed, ["lang", "term"], "left_semi"))
            .select("lang", "term", "counts"))


def shares(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """``1 + floor(UNIT * counts / totals)`` without leaving 64 bits; no count exceeds its total."""
    share = np.zeros_like(counts)
    for _ in range(3):
        counts = counts * 1000
        share = share * 1000 + counts // totals
        counts = counts % totals
    return share + 1


def distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) * (p - q) // (p + q)


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each batch's sums of distances between all sources of a language, and each source's best terms."""
    for batch in batches:
        rows = []
        langs = batch.column("lang").dictionary_encode()
        for code, lang in enumerate(langs.dictionary.to_pylist()):
            part = batch.filter(pc.equal(langs.indices, code))
            totals = {r["source"]: r["total"] for r in part.column("totals")[0].as_py()}
            column = {source: i for i, source in enumerate(totals)}
            counts = np.zeros((part.num_rows, len(totals)), dtype=np.int64)
            entries = part.column("counts")
            at = pc.struct_field(entries.flatten(), "source").to_pylist()
            counts[pc.list_parent_indices(entries).to_numpy(), [column[s] for s in at]] = (
                pc.struct_field(entries.flatten(), "n").to_numpy())
            smoothing = 2 * part.column("n_terms")[0].as_py()
            p = shares(counts + 2, np.array(list(totals.values()), dtype=np.int64) + smoothing)
            q = shares(counts.sum(axis=1) + 2, np.int64(sum(totals.values()) + smoothing))
            telling = (counts > 0) & (p > q[:, None])
            values, terms = distance(p, q[:, None]), part.column("term").to_pylist()
            for source, i in column.items():
                sums = distance(p, p[:, i:i + 1]).sum(axis=0).tolist()
                rows += [(lang, source, "pair", other, sums[j]) for other, j in column.items() if j != i]
                best = nsmallest(TOP, ((-v, terms[t].encode()) for t, v in
                                       zip(np.flatnonzero(telling[:, i]), values[telling[:, i], i].tolist())))
                rows += [(lang, source, "term", term.decode(), -v) for v, term in best]
        yield pa.RecordBatch.from_pylist([dict(zip(("lang", "source", "part", "item", "value"), r)) for r in rows],
                                         schema=pa.schema([(c, pa.string()) for c in ("lang", "source", "part", "item")]
                                                          + [("value", pa.int64())]))


def source_divergence(docs: DataFrame, min_docs: int = 10, lang_col: str = "lang", source_col: str = "source",
                      text_col: str = "text") -> DataFrame:
    """(lang, source, part, item, value, rank): what sets each source of a language apart.

    Part ``pair`` ranks all other sources of the language by their distance over all of its terms;
    part ``term`` lists the source's ``TOP`` terms that it uses more than the language as a whole.
    Null texts, languages and sources count as empty ones; sources without terms have distances too.
    Texts are read whole. Repeated rows are documents of their own. Other columns are ignored. Every
    source is compared with every other, so the result has the square of a language's sources.
    """
    docs = docs.select(*[F.coalesce(F.col(f"`{c}`").cast("string"), F.lit("")).alias(name) for c, name in
                         ((lang_col, "lang"), (source_col, "source"), (text_col, "text"))])
    terms = written(term_counts(docs, min_docs), "divergence-kept")
    totals = terms.select("lang", F.inline("counts")).groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = written(docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left")
                     .select("lang", "source", F.coalesce("total", F.lit(0)).alias("total")), "divergence-groups")
    languages = (groups.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("source", "total"))).alias("totals"))
                 .join(terms.groupBy("lang").agg(F.count("*").alias("n_terms")), "lang"))
    compared = written(join_groups(terms, languages, ["lang"], "term").select("lang", "term", "counts", "totals", "n_terms").mapInArrow(
        _compare, "lang string, source string, part string, item string, value long"), "divergence-compared")
    others = groups.select("lang", F.col("source").alias("item"))
    pairs = (groups.join(others, "lang").where(F.col("source") != F.col("item"))
             .select("lang", "source", F.lit("pair").alias("part"), "item", F.lit(0).cast("long").alias("value")))
    value_order = Window.partitionBy("lang", "source", "part").orderBy(F.col("value").desc(), "item")
    return (compared.unionByName(pairs).groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
            .withColumn("rank", F.row_number().over(value_order))
            .where((F.col("part") == "pair") | (F.col("rank") <= TOP)))


def document_source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """What sets the sources of the documents apart, per language."""
    return source_divergence(read_table(spark, data_dir, "documents"))
