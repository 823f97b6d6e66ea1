"""Removal of long strings that occur more than once anywhere in a corpus.

A byte goes if some string of ``length`` bytes that covers it also starts elsewhere. Comparing all
such strings would mean a row per byte. Instead each string names its *anchor*, the place in it whose
next ``GRAM`` bytes have the smallest hash. Equal strings have the same anchor, and neighbouring
strings mostly share one, so a text falls into some hundred bytes long *regions* of strings with one
anchor. A region whose whole text occurs twice is done. Only where the bytes at an anchor occur in
different surroundings, at the rims of repeated passages, are single strings compared, one copy of
each region. Such regions travel as text, which is far smaller than a row for each of their strings.
Those of one anchor meet in one group; where too many share an anchor, their strings are counted as rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinrate.llm.hashing import prefix_sums, stretch_hashes
from kinrate.llm.text import SLICE, in_slices, join_groups, texts_by_id, written
from kinrate.sources.tables import read_table

LENGTH = 400
GRAM = 64
CHUNK = 1 << 22  # starts handled at once; their places fit the low bits of a key
GROUP = 2000  # regions compared at once, on average
MAX_GROUP = 10_000  # regions with one anchor that are compared at once, some 50 MB; of more, strings are counted as rows
MAX_BROADCAST_REGIONS = 2_000_000  # some 30 bytes each


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each run of ``width`` values."""
    n = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, dtype=values.dtype)
    padded[:len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1:width - 1 + n])


def regions(data: np.ndarray, length: int = LENGTH, gram: int = GRAM) -> tuple[np.ndarray, ...]:
    """Runs of string starts with one anchor: first start, last start, whole hash, anchor hash."""
    out = []
    sums = prefix_sums(data)
    for begin in range(0, len(data) - length + 1, CHUNK):
        end = min(begin + CHUNK, len(data) - length + 1)  # starts begin..end-1
        at = np.arange(begin, end + length - gram)
        grams = stretch_hashes(sums, at, at + gram)
        keys = (grams & ~np.uint64((1 << 23) - 1)) | (at - begin).astype(np.uint64)
        anchors = (sliding_minimum(keys, length - gram + 1) & np.uint64((1 << 23) - 1)).astype(np.int64)
        cuts = np.flatnonzero(np.diff(anchors)) + 1
        first = np.concatenate([[0], cuts])
        last = np.concatenate([cuts, [len(anchors)]]) - 1
        whole = stretch_hashes(sums, first + begin, last + begin + length) \
            + (anchors[first] - first).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        out.append((first + begin, last + begin, whole.view(np.int64), grams[anchors[first]].view(np.int64)))
    return tuple(map(np.concatenate, zip(*out))) if out else tuple(np.empty(0, np.int64) for _ in range(4))


def _bytes(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode("utf-8"), dtype=np.uint8)


def _regions(rows: DataFrame, length: int) -> DataFrame:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [regions(_bytes(t), length) for t in batch.column("text").to_pylist()]
            if not found:
                continue
            sizes = [len(f[0]) for f in found]
            columns = {c: np.concatenate(v) for c, v in zip(("first", "last", "whole", "gram"), zip(*found))}
            yield pa.RecordBatch.from_pydict({"doc": np.repeat(batch.column("doc").to_numpy(), sizes)} | columns)

    return rows.select("doc", "text").mapInArrow(find, "doc long, first long, last long, whole long, gram long")


def _surroundings(rows: DataFrame, length: int) -> DataFrame:
    """A row per region in the ``parts`` of each text: gram, doc, first and the bytes that its strings cover.

    Equal texts give equal rows, one for each task at most.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch in in_slices(batches):
            out: dict[str, list] = {c: [] for c in ("gram", "doc", "first", "bytes")}
            for doc, text, parts in zip(*(batch.column(c).to_pylist() for c in ("doc", "text", "parts"))):
                if doc in seen:
                    continue
                seen.add(doc)
                data = text.encode("utf-8")
                for p in parts:
                    for c, v in zip(out, (p["gram"], doc, p["first"], data[p["first"]:p["last"] + length])):
                        out[c].append(v)
            yield pa.RecordBatch.from_pydict({
                c: pa.array(v, pa.binary() if c == "bytes" else pa.int64()) for c, v in out.items()})

    return rows.select("doc", "text", "parts").mapInArrow(find, "gram long, doc long, first long, bytes binary")


def _strings(data: list[bytes], length: int) -> tuple[np.ndarray, ...]:
    """Every string of the given regions: its region, its place there and its hash."""
    sizes = np.array([len(d) for d in data], dtype=np.int64)
    begins, counts = np.cumsum(sizes) - sizes, sizes - length + 1
    region = np.repeat(np.arange(len(data)), counts)
    place = np.arange(len(region)) - np.repeat(np.cumsum(counts) - counts, counts)
    strings = [np.empty(0, dtype=np.uint64)]
    for i in range(0, len(data), SLICE):
        within = slice(counts[:i].sum(), counts[:i + SLICE].sum())
        starts = begins[region[within]] - begins[i] + place[within]
        sums = prefix_sums(np.frombuffer(b"".join(data[i:i + SLICE]), dtype=np.uint8))
        strings.append(stretch_hashes(sums, starts, starts + length))
    return region, place, np.concatenate(strings).view(np.int64)


def _repeated_in_groups(regions: DataFrame, groups: int, length: int) -> DataFrame:
    """The runs of strings that occur more than once in ``regions``, where all regions of a gram meet."""
    def find(table: pa.Table) -> pa.Table:
        _, one = np.unique(np.stack([table.column(c).to_numpy() for c in ("doc", "first")]), axis=1, return_index=True)
        table = table.take(one)
        region, place, strings = _strings(table.column("bytes").to_pylist(), length)
        order = np.argsort(strings)
        same = np.diff(strings[order]) == 0
        again = np.sort(order[np.append(same, False) | np.insert(same, 0, False)])
        ends = (np.diff(again) > 1) | (np.diff(region[again]) > 0)
        some = np.ones(min(len(again), 1), dtype=bool)
        head, tail = again[np.append(some, ends)], again[np.append(ends, some)]
        first = table.column("first").to_numpy()[region[head]]
        return pa.table({"doc": table.column("doc").to_numpy()[region[head]], "first": first + place[head],
                         "end": first + place[tail] + length})

    group = F.pmod(F.xxhash64("gram"), F.lit(groups))
    return (regions.select("doc", "first", "bytes", group.alias("group")).groupBy("group")
            .applyInArrow(find, "doc long, first long, end long"))


def _repeated_by_rows(regions: DataFrame, length: int) -> DataFrame:
    """As :func:`_repeated_in_groups`, by a row per string, however many regions share a gram."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            region, place, strings = _strings(batch.column("bytes").to_pylist(), length)
            yield pa.RecordBatch.from_pydict({"doc": batch.column("doc").to_numpy()[region], "string": strings,
                                              "start": batch.column("first").to_numpy()[region] + place})

    strings = written(regions.dropDuplicates(["doc", "first"]).select("doc", "first", "bytes")
                      .mapInArrow(find, "doc long, string long, start long"), "repeated-strings")
    again = written(strings.groupBy("string").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "repeated-again")
    return (join_groups(strings, again, ["string"], "start", size="n")
            .select("doc", F.col("start").alias("first"), (F.col("start") + length).alias("end")))


def remove_repeated_text(docs: DataFrame, length: int = LENGTH, id_col: str = "doc_id",
                         text_col: str = "text") -> DataFrame:
    """Per row: the id, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept`` (the bytes that remain).

    Strings are judged on the input, so every copy of a passage goes. They never cross documents.
    ``n_spans`` counts the removed runs. Null texts count as empty; repeated rows count as copies of
    each other; other columns are ignored.
    """
    # Rows with equal texts lose the same bytes, so the text itself serves as the key.
    rows = texts_by_id(docs, id_col, text_col).withColumn("text", F.coalesce("text", F.lit("")))
    rows = rows.withColumn("doc", F.xxhash64("text"))
    found = written(_regions(rows, length), "repeated-regions")
    wholes = written(found.groupBy("whole").agg(F.count(F.lit(1)).alias("n"), F.min("gram").alias("gram"),
                                                F.min(F.struct("doc", "first", "last")).alias("one")), "repeated-wholes")
    copied = join_groups(found.select("whole", "doc", "first", "last"), wholes.where("n > 1").select("whole", "n"),
                         ["whole"], "first", size="n").select("doc", "first", (F.col("last") + length).alias("end"))

    mixed = written(wholes.groupBy("gram").agg(F.count(F.lit(1)).alias("wholes")).where("wholes > 1"), "repeated-mixed")
    n, most = mixed.agg(F.coalesce(F.sum("wholes"), F.lit(0)), F.coalesce(F.max("wholes"), F.lit(0))).first()

    def surroundings(grams: DataFrame) -> DataFrame:
        rims = (wholes.join(grams, "gram", "left_semi").groupBy("one.doc")
                .agg(F.collect_list(F.struct("one.first", "one.last", "gram")).alias("parts")))
        return _surroundings(rows.join(F.broadcast(rims) if n <= MAX_BROADCAST_REGIONS else rims, "doc"), length)

    single = _repeated_in_groups(surroundings(mixed.where(F.col("wholes") <= MAX_GROUP)), n // GROUP + 1, length)
    if most > MAX_GROUP:
        single = single.unionByName(_repeated_by_rows(surroundings(mixed.where(F.col("wholes") > MAX_GROUP)), length))
    spans = (copied.unionByName(single).distinct()
             .groupBy("doc").agg(F.collect_list(F.struct("first", "end")).alias("spans")))
    copies = rows.groupBy("doc").agg(F.count(F.lit(1)).alias("copies"))
    spans = written(spans.join(copies, "doc"), "repeated-spans")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: dict[str, list] = {c: [] for c in ("n_bytes", "n_removed", "n_spans", "kept")}
            for text, parts in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist()):
                data = _bytes(text)
                edges = np.zeros(len(data) + 1, dtype=np.int32)
                for p in parts or ():
                    edges[p["first"]] += 1
                    edges[p["end"]] -= 1
                gone = np.cumsum(edges)[:-1] > 0
                n_spans = int(np.count_nonzero(np.diff(np.concatenate([[0], gone.view(np.int8)])) == 1))
                for c, v in zip(out, (len(data), int(gone.sum()), n_spans, data[~gone].tobytes())):
                    out[c].append(v)
            yield pa.RecordBatch.from_pydict({"id": batch.column("id")} | out)

    kind = rows.schema["id"].dataType.simpleString()
    return (join_groups(rows, spans, ["doc"], "id", how="left", size="copies").select("id", "text", "spans")
            .mapInArrow(cut, f"id {kind}, n_bytes long, n_removed long, n_spans long, kept binary")
            .withColumnRenamed("id", id_col))


def document_repeated_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without strings of 400 bytes that occur more than once."""
    cut = remove_repeated_text(read_table(spark, data_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
