"""Personal data found by patterns and by a semi-Markov conditional random field.

Plain patterns find e-mail addresses, IP addresses, card numbers and phone numbers in their usual
form. Around what is left (digits, at signs, a written-out "at") a semi-Markov field looks for
less usual forms, such as ``ann [at] mail [dot] org`` or a phone number without its plus sign. It
scores whole candidate spans, so a feature can be "12 digits in four groups", and dynamic
programming picks the best set of non-overlapping spans with their kinds.
"""

from __future__ import annotations

import math
import random
import re
from bisect import bisect_right
from collections import Counter
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kinrate.llm.text import in_slices, texts_by_id
from kinrate.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int, str]  # start, end (exclusive), kind; in code points

# Each candidate of the field has four digits or an "at", so text without either needs no decoding.
AT = re.compile(r"@|(?<![^\W\d_])[Aa][Tt](?![^\W\d_])")
TRIGGER = re.compile(rf"[0-9]+|{AT.pattern}")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# The look-behind skips starts inside a number, which could only fail again.
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
TOKEN = re.compile(r"[0-9]+|[^\W\d_]+|[^\w\s]|_")

MAX_SPAN_TOKENS = 16


def digits_of(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def passes_luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """The spans that plain patterns find, by start and kind; per kind they don't overlap."""
    found, free = [], 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            free = domain.end()
            found.append((start, free, "email"))
        at = text.find("@", max(at + 1, free))
    for m in IP.finditer(text):
        if all(len(p.lstrip("0")) < 4 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
            found.append((*m.span(), "ip"))
    for m in CARD.finditer(text):
        if 14 <= len(m[0]) and 14 <= len(d := digits_of(m[0])) <= 19 and passes_luhn(d):
            found.append((*m.span(), "card"))
    for m in PHONE.finditer(text):
        if 10 <= len(digits_of(m[0])) <= 15:
            found.append((*m.span(), "phone"))
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


# -- the semi-Markov field --------------------------------------------------------------------

def candidates(text: str, tokens: list[tuple[int, int]]) -> list[tuple[int, int, str]]:
    """Token ranges (first, end) and kinds that a span could have at all."""
    out = []
    words = [text[a:b] for a, b in tokens]
    lower = [w.lower() for w in words]
    n_digits = [len(w) if w.isdecimal() and w.isascii() else 0 for w in words]
    for i, word in enumerate(words):
        if not (word.isalnum() or word in "+("):
            continue
        total = letters = 0
        for j in range(i, min(len(words), i + MAX_SPAN_TOKENS)):
            total += n_digits[j]
            letters += words[j].isalpha()
            if not words[j].isalnum() or j == i:
                continue
            if letters == 0:
                if 14 <= total <= 19 and passes_luhn("".join(filter(str.isdecimal, words[i:j + 1]))):
                    out.append((i, j + 1, "card"))
                if 9 <= total <= 15:
                    out.append((i, j + 1, "phone"))
                if sum(map(bool, n_digits[i:j + 1])) == 4 and total <= 12 and word.isdecimal() \
                        and all(int(w) <= 255 for w in words[i:j + 1] if w.isdecimal()):
                    out.append((i, j + 1, "ip"))
            elif letters >= 3 and word not in "+(" and ("@" in words[i:j] or "at" in lower[i + 1:j]) \
                    and (lower[j - 1] == "dot" or "dot" in lower[i:j] or words[j - 1] == "."):
                out.append((i, j + 1, "email"))
    return out


def span_features(text: str, tokens: list[tuple[int, int]], first: int, end: int, kind: str) -> list[str]:
    """What the whole span looks like, each feature named for its kind."""
    words = [text[a:b] for a, b in tokens[first:end]]
    span = text[tokens[first][0]:tokens[end - 1][1]]
    groups = [w for w in words if w.isdecimal()]
    digits = "".join(groups)
    before = text[tokens[first - 1][0]:tokens[first - 1][1]].lower() if first else ""
    after = text[tokens[end][0]:tokens[end][1]].lower() if end < len(tokens) else ""
    marks = "".join(sorted({c for c in span if not c.isalnum()}))
    names = ["bias", f"marks={marks}", f"groups={min(len(groups), 6)}",
             f"first={words[0] if words[0] in ('+', '(', '00') else 'group' if groups else 'word'}",
             f"zeros={digits.startswith('00')}", f"digits={min(len(digits), 20)}",
             f"touches={first > 0 and tokens[first - 1][1] == tokens[first][0]}"
             f"{end < len(tokens) and tokens[end][0] == tokens[end - 1][1] and after not in '.,;:!?'}"]
    if kind == "card":
        names += [f"luhn={passes_luhn(digits)}", f"even={len({len(g) for g in groups}) == 1}"]
    elif kind == "ip":
        names += [f"octets={all(int(g) <= 255 for g in groups)}", f"dotted={span.count('.') == 3}"]
    elif kind == "phone":
        names += [f"longest={max(map(len, groups))}", f"shortest={min(map(len, groups))}",
                  f"cue={before in ('tel', 'phone', 'call', 'fax', 'mobile') or before == ':'}"]
    else:
        lower = [w.lower() for w in words]
        local = span[:AT.search(span, len(words[0])).start()].rstrip(" [(")
        names += [f"joined={' ' not in span}", f"one_name={' ' not in local}",
                  f"ats={lower.count('at') + lower.count('@')}", f"dots={min(lower.count('dot'), 3)}",
                  f"bracketed={'[' in span or '(' in span}",
                  f"words={min(sum(w.isalnum() for w in words), 8)}", f"end={len(words[-1])}"]
    return [f"{kind}:{n}" for n in names]


class SpanField:
    """A semi-Markov conditional random field over tokens: outside scores 0, a span its features."""

    def __init__(self) -> None:
        self.weights: Counter[str] = Counter()

    def _scored(self, text: str, tokens: list[tuple[int, int]]) -> list[tuple[int, int, str, float, list[str]]]:
        out = []
        for first, end, kind in candidates(text, tokens):
            names = span_features(text, tokens, first, end, kind)
            out.append((first, end, kind, sum(self.weights[n] for n in names), names))
        return out

    def train(self, examples: list[tuple[str, list[Span]]], rounds: int = 8, rate: float = 0.3) -> None:
        """Stochastic gradient steps on the likelihood of the marked spans."""
        for _ in range(rounds):
            for text, spans in examples:
                tokens = [m.span() for m in TOKEN.finditer(text)]
                scored = self._scored(text, tokens)
                n = len(tokens)
                forward, backward = [0.0] * (n + 1), [0.0] * (n + 1)
                ending, starting = {}, {}
                for c in scored:
                    ending.setdefault(c[1], []).append(c)
                    starting.setdefault(c[0], []).append(c)
                for j in range(1, n + 1):
                    forward[j] = log_sum([forward[j - 1], *(forward[c[0]] + c[3] for c in ending.get(j, ()))])
                for i in range(n - 1, -1, -1):
                    backward[i] = log_sum([backward[i + 1], *(backward[c[1]] + c[3] for c in starting.get(i, ()))])
                for first, end, kind, score, names in scored:
                    chance = math.exp(forward[first] + score + backward[end] - forward[n])
                    true = (tokens[first][0], tokens[end - 1][1], kind) in spans
                    for name in names:
                        self.weights[name] += rate * (true - chance)
            rate *= 0.8

    def decode(self, text: str) -> list[Span]:
        """The best set of non-overlapping spans."""
        tokens = [m.span() for m in TOKEN.finditer(text)]
        ending: dict[int, list] = {}
        for c in self._scored(text, tokens):
            if c[3] > 0:
                ending.setdefault(c[1], []).append(c)
        if not ending:
            return []
        best, back = [0.0] * (len(tokens) + 1), [None] * (len(tokens) + 1)
        for j in range(1, len(tokens) + 1):
            best[j] = best[j - 1]
            for c in ending.get(j, ()):
                if best[c[0]] + c[3] > best[j]:
                    best[j], back[j] = best[c[0]] + c[3], c
        spans, j = [], len(tokens)
        while j:
            c = back[j]
            if c:
                spans.append((tokens[c[0]][0], tokens[c[1] - 1][1], c[2]))
            j = c[0] if c else j - 1
        return spans[::-1]


def log_sum(values: list[float]) -> float:
    top = max(values)
    return top + math.log(sum(math.exp(v - top) for v in values))


def made_up_examples(n: int, seed: int = 7) -> list[tuple[str, list[Span]]]:
    """Invented sentences with personal data in unusual forms, and with numbers that are none."""
    r = random.Random(seed)
    number = lambda k: "".join(r.choice("0123456789") for _ in range(k))
    word = lambda: "".join(r.choice(["an", "to", "mi", "ler", "so", "ka", "ber", "in", "dot", "at"]) for _ in range(r.randint(1, 3)))

    def card() -> str:
        d = r.choice("3456") + number(14)
        d += next(c for c in "0123456789" if passes_luhn(d + c))
        return r.choice([".", "/", " . "]).join(d[i:i + 4] for i in range(0, 16, 4))

    def email() -> str:
        at, dot = r.choice([(" [at] ", " [dot] "), (" (at) ", " (dot) "), ("[at]", "[dot]"), ("(at)", "."), (" [at] ", ".")])
        return word() + r.choice(["", "." + word(), number(2)]) + at + word() + dot + r.choice(["com", "org", "net", "de"])

    yes = {
        "phone": lambda: r.choice([f"({number(3)}) {number(3)}-{number(4)}", f"00{r.randint(1, 99)} {number(3)} {number(7)}",
                                   f"{number(3)}-{number(3)}-{number(4)}"]),
        "ip": lambda: r.choice(["[.]", " . "]).join(str(r.randint(1, 255)) for _ in range(4)),
        "card": card, "email": email}
    no = [lambda: number(r.randint(1, 20)), lambda: f"20{number(2)}-0{r.randint(1, 9)}-1{number(1)} 1{number(1)}:3{number(1)}:2{number(1)}",
          lambda: f"{number(1)},{number(3)},{number(3)}.{number(2)}", lambda: f"978-3-16-{number(6)}-{number(1)}",
          lambda: f"v{number(1)}.{number(2)}.{number(1)}", lambda: f"#{number(9)}", lambda: " ".join(number(2) for _ in range(6)),
          lambda: f"{number(4)} {number(4)} {number(4)} {number(4)}", lambda: f"{word()} at {word()} dot {word()}",
          lambda: f"{number(3)} {number(4)} {number(3)}", lambda: f"{number(2)} {number(2)} {number(2)} {number(2)}",
          lambda: f"{number(4)}-{number(4)}", lambda: f"{word()}{number(6)}{word()}{number(5)}", lambda: f"{number(5)}.{number(6)}"]
    out = []
    for _ in range(n):
        left = " ".join(word() for _ in range(r.randint(0, 4)))
        left += " " if left else ""
        kind = r.choice([*KINDS, None, None, None, None])
        value = yes[kind]() if kind else r.choice(no)()
        text = left + value + r.choice(["", "."]) + " " + " ".join(word() for _ in range(r.randint(0, 4)))
        out.append((text, [(len(left), len(left) + len(value), kind)] if kind else []))
    return out


@lru_cache(maxsize=1)
def trained_field() -> SpanField:
    field = SpanField()
    field.train(made_up_examples(1200))
    return field


def find_spans(text: str | None, field: SpanField) -> tuple[list[Span], list[Span]]:
    """The pattern spans of a whole text, and all its spans by start and kind."""
    if not text or not TRIGGER.search(text):
        return [], []
    base = pattern_spans(text)
    taken = sorted((a, b) for a, b, _ in base)
    added, free = [], 0
    for a, b in [*taken, (len(text), len(text))]:  # the gaps between pattern spans
        for start, end in _stretches(text, free, a):
            part = text[start:end]
            if len(digits_of(part)) >= 4 or AT.search(part):
                added += [(first + start, last + start, kind) for first, last, kind in field.decode(part)]
        free = max(free, b)
    return base, sorted(base + added, key=lambda s: (s[0], KINDS.index(s[2])))


def _stretches(text: str, start: int, end: int) -> list[tuple[int, int]]:
    """Each trigger with all tokens that a span around it, and its features, can reach; none overlap."""
    triggers = [m.start() for m in TRIGGER.finditer(text, start, end)]
    if not triggers:
        return []
    tokens = [m.span() for m in TOKEN.finditer(text, start, end)]
    starts = [a for a, _ in tokens]
    ranges: list[tuple[int, int]] = []
    for trigger in triggers:
        at = bisect_right(starts, trigger) - 1
        first, last = max(0, at - MAX_SPAN_TOKENS), min(len(tokens) - 1, at + MAX_SPAN_TOKENS)
        if ranges and first <= ranges[-1][1]:
            first = ranges.pop()[0]
        ranges.append((first, last))
    return [(tokens[first][0], tokens[last][1]) for first, last in ranges]


def _joined(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{a}:{b}" for a, b, kind in spans)


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: the id, a count per kind (``n_email``, ...), ``base_spans`` and ``spans``.

    Both span columns list ``kind:start:end`` in code points, joined by commas: those of the plain
    patterns, which the counts count, and all. Null and empty texts have none; repeated rows each
    give a row; other columns are ignored.
    """
    field = trained_field()

    names = [*[f"n_{k}" for k in KINDS], "base_spans", "spans"]
    kinds = [pa.int64()] * len(KINDS) + [pa.string()] * 2

    @F.arrow_udf(T.StructType([*[T.StructField(f"n_{k}", T.LongType()) for k in KINDS],
                               T.StructField("base_spans", T.StringType()), T.StructField("spans", T.StringType())]))
    def find(texts: pa.Array) -> pa.Array:
        rows = []
        for text in (t for part in in_slices([texts]) for t in part.to_pylist()):
            base, spans = find_spans(text, field)
            counts = Counter(kind for _, _, kind in base)
            rows.append((*[counts[k] for k in KINDS], _joined(base), _joined(spans)))
        columns = zip(*rows) if rows else [()] * len(names)
        return pa.StructArray.from_arrays([pa.array(c, kind) for c, kind in zip(columns, kinds)], names)

    return (texts_by_id(docs, id_col, text_col).select("id", find("text").alias("found"))
            .select(F.col("id").alias(id_col), "found.*"))


def mask_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with each span of personal data in its text replaced by its kind, as in ``[EMAIL]``.

    Overlapping spans are masked as one, named for the first. Other columns stay as they are, a
    null text stays null.
    """
    field = trained_field()

    def masked(text: str | None) -> str | None:
        spans, parts, free = find_spans(text, field)[1], [], 0
        for a, b, kind in spans:
            if a >= free:
                parts += [text[free:a], f"[{kind.upper()}]"]
            free = max(free, b)
        return "".join(parts) + text[free:] if spans else text

    @F.arrow_udf(T.StringType())
    def mask(texts: pa.Array) -> pa.Array:
        parts = [pa.array(map(masked, part.to_pylist()), pa.string()) for part in in_slices([texts])]
        return pa.concat_arrays(parts) if parts else pa.array([], pa.string())

    return docs.withColumn(text_col, mask(F.col(text_col).cast("string")))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts, a digest of the pattern spans, and all spans."""
    found = find_personal_data(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", *[f"n_{k}" for k in KINDS], F.sha2("base_spans", 256).alias("base_sha256"), "spans")
