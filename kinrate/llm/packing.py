"""Packing documents into fixed-length token sequences with a steady mixture of sources.

Each source is a queue of tokens. A deficit round robin fills every window (``WINDOW_SEQUENCES``
sequences) with each source's share of tokens and carries what rounding left over, less than one
token per source, into the next window. Served this way, the number of tokens a source has given
after *k* windows is a closed formula, so a task computes where its documents go from their
position in the source's queue alone: no task waits for another and no row is sorted or grouped.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from kinrate.llm.text import in_slices, read_tokenizer
from kinrate.session import new_run_dir
from kinrate.sources.tables import read_table

SEQUENCE = 2048
WINDOW_SEQUENCES = 64
END_OF_DOCUMENT = 1
MAX_REMEMBERED = 250_000  # words, about 50 MB in each Python worker
SIGNS = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"

# Characters that every Unicode version treats alike and that normalisation leaves in place.
USUAL = re.compile(r"[!-~¡-ſ‐-‧]*")
PRE_TOKEN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
SPLITS_DIFFER = re.compile("[\x1c-\x1f]")  # white space for Python, but not for the tokenizer


def byte_letters() -> list[str]:
    """The letter that stands for each byte in byte-level vocabularies: printable bytes stand for
    themselves, the others for the letters from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


class WordEncoder:
    """Token ids of texts as little-endian 32-bit numbers, joined from remembered words.

    The vocabulary drops white space and never merges across it, so each word encodes alone.
    """

    def __init__(self, tokenizer_json: bytes, remember: int = MAX_REMEMBERED):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core already
        self.tokenizer = Tokenizer.from_str(tokenizer_json.decode("utf-8"))
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = self.tokenizer.model
        self.letters = dict(enumerate(byte_letters()))
        self.remember = remember
        self.words: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def _library(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def _letters(self, word: str) -> bytes:
        """The ids of one pre-token in lower case."""
        if not word.isascii():
            word = word.encode("utf-8").decode("latin-1").translate(self.letters)
        return array("I", [t.id for t in self.model.tokenize(word)]).tobytes()

    def _encode_word(self, word: str) -> bytes:
        if word.isascii() and word.isalpha():
            return self._letters(word.lower())
        stem = word.rstrip(SIGNS)
        if stem != word and stem.isalpha():  # signs after letters are a pre-token of their own
            return self._word(stem) + self._word(word[len(stem):])
        if USUAL.fullmatch(word) and "<|" not in word:
            return b"".join(map(self._letters, PRE_TOKEN.findall(word.lower())))
        return self._library(word)

    def _word(self, word: str) -> bytes:
        """The ids of one word. When half of the memory is full, words not met since its last turn are forgotten."""
        found = self.words.get(word)
        if found is None:
            found = self.older.get(word)
            if found is None:
                found = self._encode_word(word)
            if len(word) <= 40:
                if len(self.words) >= self.remember // 2:
                    self.older, self.words = self.words, {}
                self.words[word] = found
        return found

    def encode(self, text: str | None) -> bytes:
        if not text:
            return b""
        if SPLITS_DIFFER.search(text):
            return self._library(text)
        words = text.split()
        known = list(map(self.words.get, words))
        if None in known:
            known = [self._word(w) if k is None else k for w, k in zip(words, known)]
        return b"".join(known)


@lru_cache(maxsize=2)
def _encoder(tokenizer_json: bytes, remember: int) -> WordEncoder:
    return WordEncoder(tokenizer_json, remember)


class Mixture:
    """How many tokens each source gives to each window, and where they lie.

    ``totals`` are the sources' tokens and ``weights`` their target shares, by default in
    proportion to the totals. Within a phase, a source with share *r* of each window has given
    ``floor(k * r)`` tokens after *k* windows, so it never lags by a whole token. A source that
    runs dry leaves its share to the others, which starts a new phase; there are at most twice as
    many phases as sources.
    """

    def __init__(self, totals: dict[str, int], weights: dict[str, int] | None = None,
                 window: int = SEQUENCE * WINDOW_SEQUENCES):
        self.phases: list[dict] = []
        left = {s: n for s, n in sorted(totals.items()) if n > 0}
        weights = weights or left.copy()
        given, place = dict.fromkeys(left, 0), 0
        while left:
            whole = sum(weights.get(s, 1) for s in left)
            share = {s: weights.get(s, 1) * window for s in left}
            windows = min(n * whole // share[s] for s, n in left.items())
            if not windows:  # the last window of a source that runs dry
                share, whole, windows = {s: min(n, -(-share[s] // whole)) for s, n in left.items()}, 1, 1
            self.phases.append({"share": share, "whole": whole, "windows": windows, "given": dict(given),
                                "place": place})
            for s in share:
                n = windows * share[s] // whole
                given[s], left[s], place = given[s] + n, left[s] - n, place + n
            left = {s: n for s, n in left.items() if n}
        self._starts = lru_cache(maxsize=4096)(self._window_starts)

    def _window_starts(self, phase: int, k: int) -> dict[str, int]:
        """Where each source's tokens start in window ``k`` of a phase."""
        p = self.phases[phase]
        share, whole = p["share"].values(), p["whole"]
        given = [k * n // whole for n in share]
        parts = [(k + 1) * n // whole - g for n, g in zip(share, given)]
        return dict(zip(p["share"], accumulate(parts[:-1], initial=p["place"] + sum(given))))

    def pieces(self, source: str, start: int, length: int) -> Iterator[tuple[int, int]]:
        """Cut ``length`` tokens from ``start`` of a source's queue; yields (place, length).

        Places count all tokens of all sequences in order; a piece never crosses a sequence.
        """
        at, end = start, start + length
        for i, phase in enumerate(self.phases):
            share, whole = phase["share"].get(source, 0), phase["whole"]
            base = phase["given"].get(source, 0)
            until = min(end, base + phase["windows"] * share // whole)
            while at < until:
                k = -(-(at - base + 1) * whole // share) - 1  # the window that this token falls in
                place = self._starts(i, k)[source] + at - base - k * share // whole
                n = min(until, base + (k + 1) * share // whole) - at
                while n:
                    part = min(n, SEQUENCE - place % SEQUENCE)
                    yield place, part
                    place, at, n = place + part, at + part, n - part


def _tokenized(docs: DataFrame, tokenizer_json: bytes, remember: int, id_col: str, text_col: str,
               source_col: str) -> DataFrame:
    """Per row: id, source, ids, n_tokens, and its place among the task's tokens of that source."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task, given = _encoder(tokenizer_json, remember), TaskContext.get().partitionId(), {}
        end = np.array([END_OF_DOCUMENT], dtype="<u4").tobytes()
        for batch in in_slices(batches):
            texts, sources = batch.column("text").to_pylist(), batch.column("source").to_pylist()
            ids = [encoder.encode(t) + end for t in texts]
            starts = []
            for s, i in zip(sources, ids):
                starts.append(given.get(s, 0))
                given[s] = starts[-1] + len(i) // 4
            narrow = [np.frombuffer(i, "<u4").astype("<u2").tobytes() for i in ids] if small else ids
            yield pa.RecordBatch.from_pydict({
                "id": batch.column("id"), "source": sources, "task": pa.array([task] * len(ids), pa.int32()),
                "start": starts, "n_tokens": [len(i) // 4 for i in ids], "ids": narrow})

    small = Tokenizer.from_str(tokenizer_json.decode("utf-8")).get_vocab_size() <= 1 << 16
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"),
                       F.coalesce(F.col(source_col).cast("string"), F.lit("")).alias("source"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(encode, f"id {kind}, source string, task int, start long, n_tokens long, ids binary")


def pack_documents(docs: DataFrame, tokenizer_json: bytes, weights: dict[str, int] | None = None,
                   id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                   remember: int = MAX_REMEMBERED) -> DataFrame:
    """Place every token of every document in sequences of ``SEQUENCE`` tokens.

    Returns a row per piece of a document: the id, ``start`` (its document's tokens before it),
    ``length``, ``ids`` (32-bit little-endian), ``doc_tokens``, ``sequence_id`` and ``offset``. A
    document's ids end with ``END_OF_DOCUMENT``, so null and empty texts are that one id. All
    sequences but the last are full. Rows without a source form a source of their own; repeated
    rows are packed each. Sources are the mixture's components: their totals, one number each,
    reach the driver. The ids are written once to the session's shared folder. ``remember`` words, about
200 bytes each, stay encoded in every Python worker.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "packing")
    (_tokenized(docs, tokenizer_json, remember, id_col, text_col, source_col)
     .write.option("compression", "zstd").parquet(os.path.join(folder, "ids")))
    tokens = spark.read.parquet(os.path.join(folder, "ids"))
    by_task = tokens.groupBy("source", "task").agg(F.sum("n_tokens").alias("n"))
    earlier = Window.partitionBy("source").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    by_task.withColumn("base", F.coalesce(F.sum("n").over(earlier), F.lit(0))).write.parquet(
        os.path.join(folder, "queues"))
    queues = spark.read.parquet(os.path.join(folder, "queues"))
    totals = {r["source"]: r["n"] for r in queues.groupBy("source").agg(F.sum("n").alias("n")).collect()}

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mixture = Mixture(totals, weights)
        for batch in in_slices(batches):
            out: dict[str, list] = {c: [] for c in ("id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset")}
            for doc, source, base, n, ids in zip(*(batch.column(c).to_pylist()
                                                   for c in ("id", "source", "base", "n_tokens", "ids"))):
                ids = np.frombuffer(ids, "<u2" if len(ids) == 2 * n else "<u4").astype("<u4")
                start = 0
                for at, length in mixture.pieces(source, base, n):
                    for c, v in zip(out, (doc, start, length, ids[start:start + length].tobytes(), n,
                                          at // SEQUENCE, at % SEQUENCE)):
                        out[c].append(v)
                    start += length
            yield pa.RecordBatch.from_pydict(out, schema=schema)

    kind = tokens.schema["id"].dataType.simpleString()
    schema = pa.schema([("id", tokens.select("id").limit(0).toArrow().schema.field("id").type),
                        ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()),
                        ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())])
    return (tokens.join(queues.select("source", "task", "base"), ["source", "task"])
            .select("id", "source", (F.col("base") + F.col("start")).alias("base"), "n_tokens", "ids")
            .mapInArrow(place, f"id {kind}, start long, length long, ids binary, doc_tokens long, "
                               "sequence_id long, offset long")
            .withColumnRenamed("id", id_col))


def document_sequences(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where every piece of every document lies in the packed sequences, with a checksum of its ids."""
    packed = pack_documents(read_table(spark, data_dir, "documents"),
                            read_tokenizer("word_bpe_49k.json", tokenizer_dir))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")
