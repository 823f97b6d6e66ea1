"""Strict parsing of raw lines; the dirty lines below are made up for the tests."""

from __future__ import annotations

from kinrate.sources import lines as L

# Made-up raw rating lines covering the kinds of damage the batch loads carry.
RATING_LINES = [
    (1, 1, "12,345,4"),                 # valid
    (2, 1, "0012,345,3.5,2020-01-01,x"),  # valid: padded user, extra fields
    (3, 1, " 7 , 99 , 4.0 \r"),        # valid: spaces and carriage return
    (4, 1, "-3,5,2"),                   # valid: negative user
    (5, 1, "12,345,3,5"),               # valid: decimal comma reads as rating 3
    (6, 1, ""),                         # blank
    (7, 1, "   "),                      # blank
    (8, 1, "12,345"),                   # two fields
    (9, 1, "user,movie,rating"),        # header
    (10, 1, "12;345;4"),                # other separator
    (11, 1, "１２,345,4"),               # full-width digits
    (12, 1, "12,345,four"),             # word rating
    (13, 1, "12,345,n/a"),
    (14, 1, "12,345,NULL"),
    (15, 1, "12,,4"),                   # empty movie
    (16, 1, "12,345,"),                 # empty rating
    (17, 1, "12,345,NaN"),              # not a decimal number
    (18, 1, "12,345,1e999"),            # not finite
    (19, 1, "12,345,-.5e1"),            # valid: sign, bare fraction, exponent
]


def test_rating_lines(spark):
    df = spark.createDataFrame(RATING_LINES, "line_id bigint, shard int, value string")
    valid, bad = L.parse_rating_lines(df)
    got = {r.line_id: (r.user_id, r.movie_id, r.rating) for r in valid.collect()}
    assert got == {1: (12, "345", 4.0), 2: (12, "345", 3.5), 3: (7, "99", 4.0), 4: (-3, "5", 2.0),
                   5: (12, "345", 3.0), 19: (12, "345", -5.0)}
    assert sorted(r.line_id for r in bad.collect()) == sorted(set(range(1, 20)) - set(got))


# Made-up stored prediction lines.
PREDICTION_LINES = [
    (1, 0, "5:10,3.5"),
    (2, 0, "  5:11,4.0  "),
    (3, 0, "5,12,3.0"),        # comma instead of colon
    (4, 0, ""),
    (5, 0, "5:13,2.5,extra"),  # fields after a second comma are ignored
    (6, 0, "5:1:3,2.0"),       # two colons
    (7, 0, "x:14,2.0"),
    (8, 0, "5:,2.0"),          # empty movie
    (9, 0, "5:15,9.0E-4"),
]


def test_prediction_lines(spark):
    df = spark.createDataFrame(PREDICTION_LINES, "line_id bigint, shard int, value string")
    valid, _ = L.parse_prediction_lines(df)
    got = {r.line_id: (r.user_id, r.movie_id, r.prediction) for r in valid.collect()}
    assert got == {1: (5, "10", 3.5), 2: (5, "11", 4.0), 5: (5, "13", 2.5), 9: (5, "15", 9.0e-4)}


# Made-up stored neighbor lines.
NEIGHBOR_LINES = [
    (1, "1,2,0.5,10:4,11:3"),
    (2, "1,3,9.0E-4,"),          # trailing comma, empty evidence
    (3, "1;2;0.5;10:4"),         # other separator
    (4, "1,2,0.5,10:4,bad"),     # a bad evidence field
    (5, "1,1,0.25,10:4,10:4"),   # self pair and repeated movie are kept
    (6, "1,2"),
    (7, "1,2,0.5,10:4:1"),       # two colons
]


def test_neighbor_lines(spark):
    df = spark.createDataFrame(NEIGHBOR_LINES, "line_id bigint, value string")
    valid, bad = L.parse_neighbor_lines(df)
    got = {r.line_id: (r.user_id, r.neighbor_id, r.similarity, [(e.movie_id, e.rating) for e in r.evidence])
           for r in valid.collect()}
    assert got == {1: (1, 2, 0.5, [("10", 4.0), ("11", 3.0)]), 2: (1, 3, 9.0e-4, []),
                   5: (1, 1, 0.25, [("10", 4.0), ("10", 4.0)])}
    assert sorted(r.line_id for r in bad.collect()) == [3, 4, 6, 7]


# Made-up partial summaries.
PARTIALS = [
    (1, "r1", "error", 0, "10,2.5"),
    (2, "r1", "error", 1, " 0,0.0 "),
    (3, "r1", "error", 2, "10\t2.5"),   # tab separated
    (4, "r1", "error", 3, ""),
    (5, "r1", "hit", 0, "7,3.0"),
    (6, "r1", "hit", 1, "7,2.5"),
    (7, "r1", "hit", 2, "7,3,1"),       # three fields
    (8, "r1", "hit", 3, "-7,3"),        # signed count
]


def test_partials(spark):
    df = spark.createDataFrame(PARTIALS, "line_id bigint, run_id string, kind string, shard int, value string")
    err, _ = L.parse_error_partials(df)
    hit, _ = L.parse_hit_partials(df)
    assert {r.line_id: (r.n, r.sum_error) for r in err.collect()} == {1: (10, 2.5), 2: (0, 0.0)}
    assert {r.line_id: (r.correct, r.wrong) for r in hit.collect()} == {5: (7, 3), 6: (7, 3)}
