"""Encoding texts to SentencePiece ids, and back, with a bounded window over the text.

For every position the encoder keeps one backpointer: the last piece of the text read so far. A
piece may follow another only if merging their joined text gives back just these two, which makes
the backpointer unique, so this finds the ids of a byte-pair model exactly. As soon as all
backpointers that a later piece could still use lead through one boundary, the ids before it are
final and leave memory. Between two characters that no piece holds side by side, as before a space,
there is always such a boundary, so the parts between them encode alone and are remembered.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from kinrate.llm.text import read_tokenizer, texts_by_id
from kinrate.sources.tables import read_table

SPACE = "▁"
STRETCH = re.compile(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+")
MAX_REMEMBERED = 1_000_000


class PieceCodec:
    """Encodes and decodes with a byte-pair SentencePiece model that has byte fallback."""

    def __init__(self, model: bytes):
        library = SentencePieceProcessor(model_proto=model)
        n = library.get_piece_size()
        self.pieces = [library.id_to_piece(i) for i in range(n)]
        self.byte_ids = {int(self.pieces[i][3:5], 16): i for i in range(n) if library.is_byte(i)}
        self.bytes = {i: b for b, i in self.byte_ids.items()}
        ordinary = [i for i in range(n) if not (library.is_byte(i) or library.is_control(i) or library.is_unknown(i))]
        self.ids = {self.pieces[i]: i for i in ordinary}
        self.scores = {self.pieces[i]: library.get_score(i) for i in ordinary}
        self.packed = {p: i.to_bytes(4, "little") for p, i in self.ids.items()}
        self.longest = max(map(len, self.ids))
        self.inside = {p[i:i + 2] for p in self.ids for i in range(len(p) - 1)}
        self.fits: dict[tuple[str, str], bool] = {}
        self.known: dict[str, bytes] = {}

    def _merged(self, text: str) -> list[str]:
        """The pieces of a short text by merging, best score first, leftmost first."""
        parts = list(text)
        while True:
            best = max(((self.scores[p], -i) for i in range(len(parts) - 1)
                        if (p := parts[i] + parts[i + 1]) in self.scores), default=None)
            if best is None:
                return parts
            i = -best[1]
            parts[i:i + 2] = [parts[i] + parts[i + 1]]

    def _may_follow(self, left: str, right: str) -> bool:
        found = self.fits.get((left, right))
        if found is None:
            if len(self.fits) >= MAX_REMEMBERED:
                self.fits.clear()
            found = self.fits[left, right] = self._merged(left + right) == [left, right]
        return found

    def stream(self, text: str) -> Iterator[str]:
        """The pieces of ``text``, each as soon as it is final."""
        ids, fits, longest, window = self.ids, self.fits, self.longest, 4 * self.longest
        back = [""]  # by position from ``final`` on: the last piece of the text before it
        final = 0
        for end in range(1, len(text) + 1):
            for start in range(max(final, end - longest), end):
                piece = text[start:end]
                if piece in ids or end - start == 1:
                    left = back[start - final]
                    if not left or fits.get((left, piece)) or self._may_follow(left, piece):
                        back.append(piece)
                        break
            if end - final == window and end < len(text):
                live = set(range(end - longest + 1, end + 1))
                while len(live) > 1:  # step the furthest path back until all meet
                    furthest = max(live)
                    live.remove(furthest)
                    live.add(max(final, furthest - len(back[furthest - final])))
                boundary = live.pop()
                yield from self._path(back, boundary - final)
                back = back[boundary - final:]
                final = boundary
                window = max(4 * longest, 2 * (end - final))
        yield from self._path(back, len(text) - final)

    @staticmethod
    def _path(back: list[str], at: int) -> list[str]:
        """The pieces that lead to a position."""
        pieces = []
        while at:
            pieces.append(back[at])
            at -= len(back[at])
        return pieces[::-1]

    def _encode_stretch(self, text: str) -> bytes:
        """Ids of a stretch, whose parts between certain boundaries are remembered too."""
        cuts = [i for i in range(1, len(text)) if text[i - 1:i + 1] not in self.inside]
        encoded = b"".join(self._encode_part(text[a:b]) for a, b in zip([0, *cuts], [*cuts, len(text)]))
        return self._remember(text, encoded)

    def _encode_part(self, text: str) -> bytes:
        encoded = self.known.get(text)
        if encoded is None:
            encoded = self._remember(text, b"".join(map(self._piece_bytes, self.stream(text))))
        return encoded

    def _piece_bytes(self, piece: str) -> bytes:
        found = self.packed.get(piece)
        return found or b"".join(self.byte_ids[b].to_bytes(4, "little") for b in piece.encode("utf-8"))

    def _remember(self, text: str, encoded: bytes) -> bytes:
        if len(text) <= 40:
            if len(self.known) >= MAX_REMEMBERED:
                self.known.clear()
            self.known[text] = encoded
        return encoded

    def encode(self, text: str | None) -> bytes:
        """The ids of a whole text, as little-endian 32-bit numbers."""
        if not text:
            return b""
        stretches = STRETCH.findall(SPACE + text.replace(" ", SPACE))
        known = list(map(self.known.get, stretches))
        if None in known:
            known = [self._encode_stretch(s) if k is None else k for s, k in zip(stretches, known)]
        return b"".join(known)

    def decode(self, ids: np.ndarray) -> str:
        """The text of ids that ``encode`` made. A literal ``▁`` comes back as a space."""
        if not len(ids):
            return ""
        if not hasattr(self, "_texts"):
            self._texts = [bytes([self.bytes[i]]) if i in self.bytes else p.replace(SPACE, " ").encode("utf-8")
                           for i, p in enumerate(self.pieces)]
        return b"".join(map(self._texts.__getitem__, ids.tolist())).decode("utf-8", errors="replace")[1:]


@lru_cache(maxsize=2)
def _codec(model: bytes) -> PieceCodec:
    return PieceCodec(model)


def encode_pieces(docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: the id, ``piece_ids``, ``n_pieces`` and ``restored``.

    ``restored`` tells whether decoding the ids gives the text again; only a literal ``▁`` (U+2581),
    which the model can't tell from a space, prevents it. Null and empty texts have no ids. Repeated
    rows each give a row; other columns are ignored.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(model)
        for batch in batches:
            texts = batch.column("text").to_pylist()
            ids = [np.frombuffer(codec.encode(t), "<i4") for t in texts]
            sizes = np.array([len(i) for i in ids], dtype=np.int64)
            lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype("int32")),
                                             pa.array(np.concatenate([np.empty(0, "<i4"), *ids])))
            same = [codec.decode(i) == (t or "") for i, t in zip(ids, texts)]
            yield pa.RecordBatch.from_pydict({"id": batch.column("id"), "piece_ids": lists, "n_pieces": sizes,
                                              "restored": same})

    rows = texts_by_id(docs, id_col, text_col)
    kind = rows.schema["id"].dataType.simpleString()
    return (rows.mapInArrow(encode, f"id {kind}, piece_ids array<int>, n_pieces long, restored boolean")
            .withColumnRenamed("id", id_col))


def decode_pieces(encoded: DataFrame, model: bytes, id_col: str = "doc_id", ids_col: str = "piece_ids") -> DataFrame:
    """Per row of ids that ``encode_pieces`` made: the row's id and its ``text``.

    No ids give the empty text, null gives null. A literal ``▁`` (U+2581) comes back as a space.
    Repeated rows each give a row; other columns are ignored.
    """
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(model)
        for batch in batches:
            texts = [None if ids is None else codec.decode(np.array(ids, "<i4"))
                     for ids in batch.column("piece_ids").to_pylist()]
            yield pa.RecordBatch.from_pydict({"id": batch.column("id"), "text": pa.array(texts, pa.string())})

    rows = encoded.select(F.col(id_col).alias("id"), F.col(ids_col).alias("piece_ids"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(decode, f"id {kind}, text string").withColumnRenamed("id", id_col)


def document_pieces(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The SentencePiece ids of every document."""
    return encode_pieces(read_table(spark, data_dir, "documents"), read_tokenizer("piece_bpe_32k.model", tokenizer_dir))
