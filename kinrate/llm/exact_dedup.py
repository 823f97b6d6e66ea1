"""Exact duplicates found in two passes around a Bloom filter.

The first pass hashes every text and builds a filter of the bit positions that two or more texts
hit. The second pass tests each text against it: a text that misses any of its bits is certainly
unique and passes straight through; only possibly repeated texts are shuffled and grouped. The
filter has a fixed size (``blocks`` of 4 KiB), so broadcasting it is safe at any input size; when
it is too small for a corpus, more unique texts take the shuffle and the result stays the same.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kinrate.llm.text import join_groups, lower_ascii
from kinrate.session import materialize
from kinrate.sources.tables import read_table

BLOCK_BITS = 32768  # what one bitmap of Spark's bitmap functions holds
FILTER_BLOCKS = 4096  # 16 MiB in all


def _probes(key: Column, blocks: int) -> tuple[Column, list[Column]]:
    """The filter block of a 64-bit key and its two bit positions there."""
    return (F.pmod(key, F.lit(blocks)),
            [F.pmod(F.shiftrightunsigned(key, n), F.lit(BLOCK_BITS)) for n in (18, 40)])


def repeated_bits(keys: DataFrame, blocks: int = FILTER_BLOCKS) -> DataFrame:
    """First pass: (block, bitmap) of the bits that at least two rows of ``keys`` (key) hit."""
    block, bits = _probes(F.col("key"), blocks)
    return (keys.select(block.alias("block"), F.explode(F.array_distinct(F.array(*bits))).alias("bit"))
            .groupBy("block", "bit").count().where("count > 1")
            .groupBy("block").agg(F.bitmap_construct_agg("bit").alias("bitmap")))


def with_maybe_repeated(rows: DataFrame, bits: DataFrame, blocks: int = FILTER_BLOCKS) -> DataFrame:
    """Second pass: ``rows`` (with a column key) and ``maybe``, false where a row is surely unique."""
    block, positions = _probes(F.col("key"), blocks)

    def is_set(p: Column) -> Column:
        byte = F.conv(F.hex(F.substring("bitmap", (F.floor(p / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
        return F.call_function("getbit", byte, F.pmod(p, F.lit(8)).cast("int")) == 1

    return (rows.withColumn("block", block)
            .join(F.broadcast(bits), "block", "left")
            .withColumn("maybe", F.col("bitmap").isNotNull() & is_set(positions[0]) & is_set(positions[1]))
            .drop("block", "bitmap"))


def mark_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          blocks: int = FILTER_BLOCKS) -> DataFrame:
    """Per row: the id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal when identical after lower-casing A-Z; null counts as empty. The largest id of
    equal texts stays; a null id stays only if all ids of its group are null. Rows that repeat the
    largest id are all marked as kept. Other columns of ``docs`` are ignored.
    """
    hashed = materialize(docs.select(F.col(id_col).alias("id"),
                                     F.sha2(lower_ascii(F.col(text_col)), 256).alias("sha"))
                         .withColumn("key", F.xxhash64("sha")))
    tested = with_maybe_repeated(hashed, repeated_bits(hashed, blocks), blocks)
    alone = tested.where(~F.col("maybe")).select("id", F.col("id").alias("keep_id"),
                                                 F.lit(1).cast("long").alias("group_size"), "sha")
    again = tested.where("maybe").select("id", "sha")
    groups = again.groupBy("sha").agg(F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    return (alone.unionByName(join_groups(again, groups, ["sha"], spread="id"))
            .select(F.col("id").alias(id_col), "keep_id", "group_size",
                    F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), F.col("sha").alias("text_sha256")))


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          blocks: int = FILTER_BLOCKS) -> DataFrame:
    """``docs`` with one row of each group of equal texts: the one with the largest id.

    Equality is that of ``mark_exact_duplicates``. Among rows with that id and equal texts, the
    largest row by its other columns stays. Columns are unchanged and need an order (no maps).
    """
    row = F.struct(*[F.col(f"`{c}`") for c in [id_col, *[c for c in docs.columns if c != id_col]]])
    hashed = docs.select(row.alias("row"), F.sha2(lower_ascii(F.col(text_col)), 256).alias("sha"))
    hashed = hashed.withColumn("key", F.xxhash64("sha"))
    bits = materialize(repeated_bits(hashed.select("key"), blocks))
    tested = with_maybe_repeated(hashed, bits, blocks)
    again = tested.where("maybe").groupBy("sha").agg(F.max("row").alias("row"))
    return (tested.where(~F.col("maybe")).select("row").unionByName(again.select("row"))
            .select(*[F.col(f"row.`{c}`") for c in docs.columns]))


def document_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stays of each group of equal texts."""
    return mark_exact_duplicates(read_table(spark, data_dir, "documents"))
