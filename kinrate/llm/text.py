"""Small helpers shared by the document operators."""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinrate.session import new_run_dir

ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z only; other letters keep their case. Null counts as the empty text."""
    return F.translate(F.coalesce(text, F.lit("")), ASCII_UPPER, ASCII_UPPER.lower())


def texts_by_id(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The two columns an operator reads, as (id, text); other columns never reach it."""
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))


def read_tokenizer(name: str, folder: str | None = None) -> bytes:
    """The content of one tokenizer file, read once on the driver and shipped with the tasks.

    ``folder`` defaults to the environment variable ``TOKENIZER_DIR``.
    """
    folder = folder or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, name), "rb") as f:
        return f.read()


SLICE = 500


def in_slices(batches: Iterable[pa.RecordBatch | pa.Array]) -> Iterator[pa.RecordBatch | pa.Array]:
    """The same rows in pieces of at most ``SLICE``, so a task holds few texts as Python objects at a time."""
    for batch in batches:
        for start in range(0, len(batch), SLICE):
            yield batch.slice(start, SLICE)


SALTS = 16
HOT = 10_000  # a key is hot with over 1 / HOT of all rows, so there are never more hot keys than this
MAX_BROADCAST_IDS = 2_000_000  # 16 MB of 64-bit ids


def join_groups(rows: DataFrame, groups: DataFrame, keys: list[str], spread: str,
                how: str = "inner", size: str | None = None) -> DataFrame:
    """Give each row the columns of its group, where one group may hold a large share of the rows.

    ``groups`` has a row per group. It is repeated once per salt, and the rows of a group are
    spread over the salts by a hash of their ``spread`` column. With ``size``, the column of ``groups``
    that counts a group's rows, only hot groups are repeated; ``groups`` should then be a stored table.
    """
    salts = F.array(*[F.lit(i).cast("long") for i in range(SALTS)])
    salt = F.pmod(F.xxhash64(spread), F.lit(SALTS))
    if size:
        is_hot = F.col(size) * HOT > F.lit(groups.agg(F.sum(size)).first()[0] or 0)
        hot = groups.where(is_hot).select(*keys, F.lit(True).alias("_hot"))
        rows = rows.join(F.broadcast(hot), keys, "left")
        salt = F.when(F.col("_hot"), salt).otherwise(F.lit(0).cast("long"))
        salts = F.when(is_hot, salts).otherwise(F.array(F.lit(0).cast("long")))
    salted = groups.withColumn("_salt", F.explode(salts))
    return rows.withColumn("_salt", salt).drop("_hot").join(salted, [*keys, "_salt"], how).drop("_salt")


def small_side(ids: DataFrame) -> DataFrame:
    """``ids`` marked for broadcast if they are few enough; otherwise Spark shuffles the join."""
    few = ids.limit(MAX_BROADCAST_IDS + 1).count() <= MAX_BROADCAST_IDS
    return F.broadcast(ids) if few else ids


def written(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` as Parquet to a new folder of the session's shared folder and read it back."""
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
