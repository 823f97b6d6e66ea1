"""Token counts of whole texts under a byte-level BPE vocabulary, mostly without merging.

Byte-level BPE never merges across pre-tokens (a word with its leading space, a number, a run of
punctuation or white space). Many pre-tokens are themselves vocabulary entries that encode alone
as exactly one token. That set is proved once per worker by encoding every vocabulary string; a
pre-token then counts as one token after a set lookup, and only the remaining ones are merged. The
count of each space-separated stretch is remembered, so frequent words cost one lookup.
"""

from __future__ import annotations

import os
from base64 import b64decode
from functools import lru_cache

import pandas as pd
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from kinrate.llm.text import read_tokenizer, texts_by_id
from kinrate.sources.tables import read_table

# The pre-token pattern of byte-level BPE vocabularies.
PRE_TOKEN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

# Characters whose classes (letter, number, white space) are the same in every Unicode version.
# A text with any other character is encoded whole by the tokenizer library.
UNUSUAL = regex.compile(r"[^\t\n\v\f\r\x20-\x7e\xa0-ſ‐-‧‰-⁞]")

# A space between two other characters always starts a pre-token; a longer white space may not.
WIDE_SPACE = regex.compile(r" \s|\s |^ | $")

MAX_REMEMBERED = 1_000_000
MAX_REMEMBERED_LENGTH = 40


def whole_token_strings(tokenizer) -> set[str]:
    """Vocabulary strings that are one pre-token and encode, alone, as exactly one token."""
    ids = range(tokenizer.get_vocab_size(with_added_tokens=False))
    strings = [s for s in tokenizer.decode_batch([[i] for i in ids], skip_special_tokens=False)
               if s and "�" not in s and PRE_TOKEN.fullmatch(s)]
    encoded = tokenizer.encode_batch(strings, add_special_tokens=False)
    return {s for s, e in zip(strings, encoded) if len(e.ids) == 1 and not UNUSUAL.search(s)}


class TokenCounter:
    """Counts tokens of texts; remembers the counts of a bounded number of short stretches."""

    def __init__(self, tokenizer_json: bytes, ranks: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core already
        self.tokenizer = Tokenizer.from_str(tokenizer_json.decode("utf-8"))
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.whole = whole_token_strings(self.tokenizer)
        self.merges = tiktoken.Encoding(
            "merges", pat_str=PRE_TOKEN.pattern, special_tokens={},
            mergeable_ranks={b64decode(t): int(r) for t, r in map(bytes.split, ranks.splitlines())})
        self.remembered: dict[str, int] = {}

    def _library(self, text: str) -> int:
        return len(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def _by_pre_token(self, text: str) -> int:
        pre_tokens = PRE_TOKEN.findall(text)
        rest = [t for t in pre_tokens if t not in self.whole]
        return len(pre_tokens) - len(rest) + sum(len(self.merges.encode_ordinary(t)) for t in rest)

    def _new_stretch(self, word: str) -> int:
        n = self._by_pre_token(" " + word)
        if len(word) <= MAX_REMEMBERED_LENGTH:
            if len(self.remembered) >= MAX_REMEMBERED:
                self.remembered.clear()
            self.remembered[word] = n
        return n

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        if UNUSUAL.search(text) or any(s in text for s in self.special):
            return self._library(text)
        if WIDE_SPACE.search(text):
            return self._by_pre_token(text)
        first, *words = text.split(" ")
        known = [self.remembered.get(w) for w in words]
        n = self._by_pre_token(first)
        if None in known:
            n += sum(self._new_stretch(w) for w, k in zip(words, known) if k is None)
            known = filter(None, known)
        return n + sum(known)


@lru_cache(maxsize=2)
def _counter(tokenizer_json: bytes, ranks: bytes) -> TokenCounter:
    return TokenCounter(tokenizer_json, ranks)


def count_tokens(docs: DataFrame, tokenizer_json: bytes, ranks: bytes, id_col: str = "doc_id",
                 text_col: str = "text", limit: int = 512) -> DataFrame:
    """Per row: the id, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit``).

    ``tokenizer_json`` and ``ranks`` are the two files of one vocabulary: the tokenizer's own, which
    settles the counts, and its merge ranks (a base64 token and its rank per line), which merge the
    pre-tokens that are not whole tokens.

    Special-token strings inside a text count as the tokenizer counts them by default; no begin
    or end token is added. A null text counts as empty: no bytes, no tokens. Repeated rows each
    give a row, an empty table gives none, and other columns of ``docs`` are ignored.
    """
    @F.pandas_udf("long")
    def tokens(texts: pd.Series) -> pd.Series:
        counter = _counter(tokenizer_json, ranks)
        return pd.Series([counter.count(t) for t in texts], dtype="int64")

    return (texts_by_id(docs, id_col, text_col)
            .select(F.col("id").alias(id_col),
                    F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                    tokens("text").alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > limit))


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of every document, and whether it exceeds a context of 512 tokens."""
    return count_tokens(read_table(spark, data_dir, "documents"),
                        read_tokenizer("byte_bpe_50k.json", tokenizer_dir),
                        read_tokenizer("byte_bpe_50k.tiktoken", tokenizer_dir))
