"""Column expressions for reading delimited text fields strictly.

All checks are regular expressions over ASCII characters followed by a cast, so they
run inside whole-stage code generation and never reach a Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An integer written in ASCII digits with an optional leading minus; leading zeros allowed.
SIGNED_INTEGER = r"^-?[0-9]+\z"
# A count: ASCII digits only.
UNSIGNED_INTEGER = r"^[0-9]+\z"
# A decimal number: optional sign, digits with optional fraction (or a bare fraction),
# optional exponent. Words such as NaN or Infinity do not match.
DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove surrounding white space (spaces, tabs, carriage returns, line feeds)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+\z", "")


def split_fields(c: Column | str, sep: str = ",") -> Column:
    """Split on ``sep``, drop empty trailing fields, then trim each field.

    Empty trailing fields do not count (the line format allows trailing commas), and
    they are dropped before trimming, so ``a,b,c,`` has three fields but ``a,b,c, `` four.
    """
    fields = F.split(F.regexp_replace(_col(c), f"[{sep}]+$", ""), f"[{sep}]")
    return F.when(_col(c).rlike(r"\s"), F.transform(fields, strip_ws)).otherwise(fields)


def parse_long(c: Column | str, pattern: str = SIGNED_INTEGER) -> Column:
    """The field as a bigint when it matches ``pattern`` and fits; otherwise null."""
    c = _col(c)
    return F.when(c.rlike(pattern), c.try_cast("bigint"))


# How Spark prints the IEEE special values of a double.
SPECIAL_DOUBLES = ("NaN", "Infinity", "-Infinity")


def parse_double(c: Column | str, special: bool = False) -> Column:
    """The field as a double when it is a decimal number; otherwise null.

    ``special`` also accepts NaN and the infinities as Spark prints them, for reading
    back text that this library wrote itself.
    """
    c = _col(c)
    ok = c.rlike(DECIMAL)
    if special:
        ok = ok | c.isin(*SPECIAL_DOUBLES)
    return F.when(ok, c.try_cast("double"))


def is_finite(c: Column | str) -> Column:
    """True for a non-null value that is neither infinite nor NaN."""
    c = _col(c)
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def format_rating(c: Column | str) -> Column:
    """Print a rating the way the text formats carry it: ``4`` for whole values, ``3.5`` otherwise."""
    c = _col(c)
    whole = (c == F.floor(c)) & (F.abs(c) < F.lit(1e15))
    return F.when(whole, c.cast("bigint").cast("string")).otherwise(c.cast("string"))


# Characters with a meaning in the text formats, and white space, which readers trim.
RESERVED = ",:+ \t\n\v\f\r"


def escape_id(c: Column | str) -> Column:
    """A movie id as the text formats carry it: reserved characters as ``%`` and their hexadecimal code.

    Ids without such characters stay as they are; the empty id is a lone ``%``.
    """
    c = _col(c)
    text = F.replace(c, F.lit("%"), F.lit("%25"))
    for char in RESERVED:
        text = F.replace(text, F.lit(char), F.lit(f"%{ord(char):02X}"))
    return F.when(c == "", "%").when(c.rlike(r"[%,:+\s]"), text).otherwise(c)


def unescape_id(c: Column | str) -> Column:
    """The movie id that :func:`escape_id` wrote."""
    c = _col(c)
    text = c
    for char in RESERVED + "%":  # the sign itself comes last, so nothing is decoded twice
        text = F.replace(text, F.lit(f"%{ord(char):02X}"), F.lit(char))
    return F.when(c == "%", "").when(c.contains("%"), text).otherwise(c)


def pairs_text(pairs: Column | str, sep: str) -> Column:
    """Join an array of (movie_id, rating) structs as ``movie:rating`` items."""
    return F.array_join(
        F.transform(_col(pairs), lambda p: F.concat(escape_id(p["movie_id"]), F.lit(":"), format_rating(p["rating"]))),
        sep,
    )


# A ``movie:rating`` item: a non-empty movie without colons, one colon, a decimal rating.
PAIR = "^[^:]+:" + DECIMAL[1:]


def parse_pairs(items: Column, escaped: bool = False) -> tuple[Column, Column]:
    """Parse an array of ``movie:rating`` strings, whose movie ids may be ``escaped``.

    Returns ``(pairs, all_valid)``: the array of (movie_id, rating) structs in input
    order, and whether every item had exactly one colon, a non-empty movie and a
    decimal rating. One regular-expression test and two substring cuts per item.
    """
    def movie(s: Column) -> Column:
        found = F.substring_index(s, ":", 1)
        return unescape_id(found) if escaped else found

    parsed = F.transform(
        items,
        lambda s: F.struct(movie(s).alias("movie_id"),
                           F.substring_index(s, ":", -1).try_cast("double").alias("rating")))
    ok = F.forall(items, lambda s: s.rlike(PAIR))
    return parsed, ok
