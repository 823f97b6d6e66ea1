"""Plain-SQL statements of what the jobs in :mod:`kinrate.plans.jobs` return.

Each constant is one DuckDB query over the dataset's tables registered as views under
their own names (``movie_ratings``, ``rating_requests``, ...). They restate every
definition directly -- pairs of rating rows, votes, full outer alignment -- without the
Spark plans' shortcuts (row weights, per-movie totals, text stages), so the tests can
hold each job against an independent statement of its result.
"""

from __future__ import annotations

# Decimal number: optional sign, digits with optional fraction or a bare fraction, exponent.
DEC = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
INT = r"-?[0-9]+"
WIDTH = 264943


def _block(x: str, width: int = WIDTH, blocks: int = 10) -> str:
    return f"(CASE WHEN {x} > 0 AND {x} <= {(blocks - 1) * width} THEN ({x} - 1) // {width} ELSE {blocks - 1} END)"


_BASE = """
r AS (SELECT user_id, movie_id, rating FROM movie_ratings WHERE rating IS NOT NULL),
latest AS (SELECT user_id, arg_max(movie_ids, line_no) AS movie_ids FROM rating_requests GROUP BY user_id),
split AS (
  SELECT r.user_id, r.movie_id, r.rating,
         coalesce(list_contains(l.movie_ids, r.movie_id), false) AS is_target
  FROM r JOIN latest l ON r.user_id = l.user_id),
actuals AS (SELECT user_id, movie_id, max(rating) AS actual FROM split WHERE is_target GROUP BY user_id, movie_id)"""


def _search(strategy: str = "exhaustive", width: int = WIDTH, sfx: str = "") -> str:
    """CTEs co, pairs, nb (user_id, neighbor_id, similarity), votes and preds of one strategy.

    ``sfx`` is appended to every CTE name so that two strategies can share one query.
    """
    block = ""
    if strategy == "blocked":
        block = f" AND {_block('o.user_id', width)} = ({_block('s.user_id', width)} + 1) % 10"
    distance = "dh" if strategy == "history_only" else "d"
    keep = "nt > 0" if strategy in ("blocked", "loose") else "nt > 0 AND nh > 0"
    return f""",
co{sfx} AS (
  SELECT s.user_id, o.user_id AS neighbor_id, s.movie_id, s.rating, o.rating AS nr, s.is_target
  FROM split s JOIN r o ON o.movie_id = s.movie_id AND o.user_id <> s.user_id{block}),
pairs{sfx} AS (
  SELECT user_id, neighbor_id,
         sum((rating - nr) * (rating - nr)) AS d,
         sum(CASE WHEN is_target THEN 0 ELSE (rating - nr) * (rating - nr) END) AS dh,
         count(*) FILTER (WHERE is_target) AS nt,
         count(*) FILTER (WHERE NOT is_target) AS nh
  FROM co{sfx} GROUP BY user_id, neighbor_id),
nb{sfx} AS (SELECT user_id, neighbor_id, 1.0 / (1.0 + {distance}) AS similarity FROM pairs{sfx} WHERE {keep}),
votes{sfx} AS (
  SELECT c.user_id, c.movie_id, c.neighbor_id, n.similarity, c.nr AS rating
  FROM co{sfx} c JOIN nb{sfx} n ON c.user_id = n.user_id AND c.neighbor_id = n.neighbor_id
  WHERE c.is_target),
preds{sfx} AS (
  SELECT user_id, movie_id, sum(similarity * rating) / sum(similarity) AS prediction
  FROM votes{sfx} GROUP BY user_id, movie_id)"""


_ERR = ("CASE WHEN actual <> 0 THEN abs(prediction - actual) / actual "
        "WHEN prediction = 0 THEN 'NaN'::DOUBLE ELSE 'Infinity'::DOUBLE END")
_HIT = "(abs(floor(prediction + 0.5 + 1e-9) - actual) <= 1)"

_TARGET_SCORES = f""",
scored AS (
  SELECT a.user_id, a.movie_id, a.actual, coalesce(p.prediction, 0.0) AS prediction,
         p.prediction IS NOT NULL AS has_prediction
  FROM actuals a LEFT JOIN preds p ON a.user_id = p.user_id AND a.movie_id = p.movie_id),
sc AS (SELECT *, {_ERR} AS relative_error, {_HIT} AS is_hit FROM scored)"""

_METRICS = """
SELECT count(*) AS n,
       CASE WHEN count(*) = 0 THEN 'NaN'::DOUBLE ELSE coalesce(sum(relative_error), 0) / count(*) END
         AS mean_relative_error,
       count(*) FILTER (WHERE is_hit) AS correct,
       count(*) FILTER (WHERE NOT is_hit) AS wrong
FROM sc"""


def _chain(strategy: str = "exhaustive", width: int = WIDTH) -> str:
    return "WITH " + _BASE + _search(strategy, width) + _TARGET_SCORES


def _neighbors(strategy: str) -> str:
    return ("WITH " + _BASE + _search(strategy) + """
SELECT n.user_id, n.neighbor_id, n.similarity,
       list_sort(list({'movie_id': c.movie_id, 'rating': c.nr}) FILTER (WHERE c.is_target)) AS evidence
FROM nb n JOIN co c ON c.user_id = n.user_id AND c.neighbor_id = n.neighbor_id
GROUP BY n.user_id, n.neighbor_id, n.similarity""")


_PRED_LINES = f"""
pl AS (SELECT line_id, shard, string_split(regexp_replace(value, '^\\s+|\\s+$', '', 'g'), ',') AS f
       FROM prediction_lines),
pk AS (SELECT line_id, shard, f, string_split(f[1], ':') AS k FROM pl),
plines AS (
  SELECT line_id, shard, TRY_CAST(k[1] AS BIGINT) AS user_id, k[2] AS movie_id, TRY_CAST(f[2] AS DOUBLE) AS prediction
  FROM pk
  WHERE len(f) >= 2 AND len(k) = 2 AND regexp_full_match(k[1], '{INT}') AND length(k[2]) > 0
    AND regexp_full_match(f[2], '{DEC}')),
sp AS (SELECT user_id, movie_id, max(prediction) AS prediction FROM plines GROUP BY user_id, movie_id)"""

_STORED = "WITH " + _BASE + "," + _PRED_LINES + f""",
aligned AS (
  SELECT coalesce(p.user_id, a.user_id) AS user_id, coalesce(p.movie_id, a.movie_id) AS movie_id,
         coalesce(p.prediction, 0.0) AS prediction, coalesce(a.actual, 0.0) AS actual,
         p.prediction IS NOT NULL AS has_prediction, a.actual IS NOT NULL AS has_actual
  FROM sp p FULL OUTER JOIN actuals a ON p.user_id = a.user_id AND p.movie_id = a.movie_id),
sc AS (SELECT *, {_ERR} AS relative_error, {_HIT} AS is_hit FROM aligned)"""

_RATING_LINES = f"""
rl AS (
  SELECT line_id, shard, value,
         list_transform(string_split(regexp_replace(value, ',+$', ''), ','),
                        lambda x: regexp_replace(x, '^\\s+|\\s+$', '', 'g')) AS f
  FROM rating_lines),
rlc AS (
  SELECT *, coalesce(len(f) >= 3 AND regexp_full_match(f[1], '{INT}') AND try_cast(f[1] AS BIGINT) IS NOT NULL
              AND length(f[2]) > 0 AND regexp_full_match(f[3], '{DEC}')
              AND isfinite(try_cast(f[3] AS DOUBLE)), false) AS ok
  FROM rl),
rlv AS (
  SELECT line_id, shard, TRY_CAST(f[1] AS BIGINT) AS user_id, f[2] AS movie_id, TRY_CAST(f[3] AS DOUBLE) AS rating
  FROM rlc WHERE ok)"""

_NEIGHBOR_LINES = f"""
nl AS (
  SELECT line_id, list_transform(string_split(regexp_replace(value, ',+$', ''), ','),
                                 lambda x: regexp_replace(x, '^\\s+|\\s+$', '', 'g')) AS f
  FROM neighbor_lines),
nlv AS (
  SELECT line_id, TRY_CAST(f[1] AS BIGINT) AS user_id, TRY_CAST(f[2] AS BIGINT) AS neighbor_id,
         TRY_CAST(f[3] AS DOUBLE) AS similarity,
         list_transform(f[4:], lambda x: {{'movie_id': string_split(x, ':')[1],
                                          'rating': TRY_CAST(string_split(x, ':')[2] AS DOUBLE)}}) AS evidence
  FROM nl
  WHERE len(f) >= 3 AND regexp_full_match(f[1], '{INT}') AND regexp_full_match(f[2], '{INT}')
    AND regexp_full_match(f[3], '{DEC}') AND isfinite(TRY_CAST(f[3] AS DOUBLE))
    AND len(list_filter(f[4:], lambda x: NOT regexp_full_match(x, '[^:]+:{DEC}'))) = 0)"""

_PARTIALS = f"""
ep AS (
  SELECT line_id, run_id, shard, string_split(regexp_replace(value, '^\\s+|\\s+$', '', 'g'), ',') AS f
  FROM eval_partials WHERE kind = 'error'),
epv AS (
  SELECT line_id, run_id, shard, TRY_CAST(f[1] AS BIGINT) AS n, TRY_CAST(f[2] AS DOUBLE) AS sum_error FROM ep
  WHERE len(f) = 2 AND regexp_full_match(f[1], '[0-9]+') AND regexp_full_match(f[2], '{DEC}')),
hp AS (
  SELECT line_id, run_id, shard, string_split(regexp_replace(value, '^\\s+|\\s+$', '', 'g'), ',') AS f
  FROM eval_partials WHERE kind = 'hit'),
hpv AS (
  SELECT line_id, run_id, shard, TRY_CAST(f[1] AS BIGINT) AS correct,
         CAST(floor(TRY_CAST(f[2] AS DOUBLE) + 0.5) AS BIGINT) AS wrong FROM hp
  WHERE len(f) = 2 AND regexp_full_match(f[1], '[0-9]+') AND regexp_full_match(f[2], '{DEC}'))"""


# ---------------------------------------------------------------- holdout and search

BUILD_PROFILES = "WITH " + _BASE + """
SELECT user_id,
       coalesce(list_sort(list({'movie_id': movie_id, 'rating': rating}) FILTER (WHERE is_target)), [])
         AS targets,
       coalesce(list_sort(list({'movie_id': movie_id, 'rating': rating}) FILTER (WHERE NOT is_target)), [])
         AS history
FROM split GROUP BY user_id"""

USER_SIMILARITY = _neighbors("exhaustive")
BLOCKED_USER_SIMILARITY = _neighbors("blocked")
LOOSE_USER_SIMILARITY = _neighbors("loose")
HISTORY_ONLY_SIMILARITY = _neighbors("history_only")

USER_RATING_VECTORS = """
SELECT user_id, list_sort(list({'movie_id': movie_id, 'rating': rating})) AS ratings, count(*) AS n_ratings
FROM movie_ratings WHERE rating IS NOT NULL GROUP BY user_id"""

PROFILE_SIZES = "WITH " + _BASE + """
SELECT user_id, count(*) FILTER (WHERE is_target) AS n_targets, count(*) FILTER (WHERE NOT is_target) AS n_history,
       count(DISTINCT movie_id) FILTER (WHERE is_target) AS target_movies,
       count(DISTINCT movie_id) FILTER (WHERE NOT is_target) AS history_movies
FROM split GROUP BY user_id"""

# ---------------------------------------------------------------- predictions

PREDICT_REQUESTED_RATINGS = "WITH " + _BASE + _search("exhaustive") + "\nSELECT * FROM preds"
PREDICT_REQUESTED_RATINGS_BLOCKED = "WITH " + _BASE + _search("blocked") + "\nSELECT * FROM preds"

PREDICT_RATINGS = "WITH " + _NEIGHBOR_LINES + """,
v AS (SELECT user_id, similarity, unnest(evidence, recursive := true) FROM nlv)
SELECT user_id, movie_id,
       CASE WHEN sum(similarity) <> 0 THEN sum(similarity * rating) / sum(similarity) END AS prediction
FROM v GROUP BY user_id, movie_id"""

PREDICTION_VOTE_COUNTS = "WITH " + _BASE + _search("exhaustive") + """
SELECT user_id, movie_id, count(*) AS votes, count(DISTINCT neighbor_id) AS voters, min(rating) AS min_vote,
       max(rating) AS max_vote, sum(similarity) AS weight, sum(similarity * rating) / sum(similarity) AS prediction
FROM votes GROUP BY user_id, movie_id"""

PREDICTIONS_WITH_TITLES = "WITH " + _BASE + _search("exhaustive") + """
SELECT p.user_id, p.movie_id, p.prediction, t.title, t.release_year
FROM preds p LEFT JOIN movie_titles t ON p.movie_id = t.movie_id"""

# ---------------------------------------------------------------- chain evaluation

EVALUATE_RECOMMENDER = _chain("exhaustive") + _METRICS
EVALUATE_RECOMMENDER_BLOCKED = _chain("blocked") + _METRICS
EVALUATE_RECOMMENDER_HISTORY_ONLY = _chain("history_only") + _METRICS
EVALUATE_RECOMMENDER_LOOSE = _chain("loose") + _METRICS

STRATEGY_COMPARISON = "WITH " + _BASE + _search("exhaustive") + _search("blocked", sfx="_b") + """
SELECT a.user_id, a.movie_id, a.actual, e.prediction AS exhaustive, b.prediction AS blocked
FROM actuals a
LEFT JOIN preds e ON a.user_id = e.user_id AND a.movie_id = e.movie_id
LEFT JOIN preds_b b ON a.user_id = b.user_id AND a.movie_id = b.movie_id"""

PER_MOVIE_ERROR = _chain() + """
SELECT movie_id, count(*) AS n, avg(relative_error) AS mean_relative_error,
       count(*) FILTER (WHERE is_hit) AS correct, count(*) FILTER (WHERE NOT is_hit) AS wrong,
       count(*) FILTER (WHERE has_prediction) AS predicted
FROM sc GROUP BY movie_id"""

RELATIVE_ERROR_HISTOGRAM = _chain() + """
SELECT CAST(CASE WHEN isnan(relative_error) THEN -1 WHEN isinf(relative_error) THEN 11
            ELSE least(10, floor(relative_error * 10 + 1e-12)) END AS INTEGER) AS bucket,
       count(*) AS keys, count(*) FILTER (WHERE is_hit) AS hits
FROM sc GROUP BY 1"""

WORST_PREDICTIONS = _chain() + """
SELECT CAST(row_number() OVER (ORDER BY relative_error DESC, user_id, movie_id) AS INTEGER) AS rank,
       user_id, movie_id, actual, prediction, relative_error
FROM sc WHERE NOT isnan(relative_error)
ORDER BY relative_error DESC, user_id, movie_id LIMIT 100"""

TOLERANCE_SWEEP = _chain() + """,
t(tolerance) AS (VALUES (0.0::DOUBLE), (0.5::DOUBLE), (1.0::DOUBLE), (2.0::DOUBLE))
SELECT t.tolerance,
       count(*) FILTER (WHERE abs(floor(prediction + 0.5 + 1e-9) - actual) <= t.tolerance) AS correct,
       count(*) FILTER (WHERE abs(floor(prediction + 0.5 + 1e-9) - actual) > t.tolerance) AS wrong
FROM t CROSS JOIN sc GROUP BY t.tolerance"""


def _width_row(width: int) -> str:
    return (_chain("blocked", width) + f"""
SELECT CAST({width} AS BIGINT) AS width, count(*) AS n,
       CASE WHEN count(*) = 0 THEN 'NaN'::DOUBLE ELSE coalesce(sum(relative_error), 0) / count(*) END
         AS mean_relative_error,
       count(*) FILTER (WHERE is_hit) AS correct, count(*) FILTER (WHERE NOT is_hit) AS wrong,
       count(*) FILTER (WHERE has_prediction) AS predicted
FROM sc""")


BLOCK_WIDTH_SWEEP = "\nUNION ALL\n".join(f"SELECT * FROM ({_width_row(w)})" for w in (66236, 132472, 264943, 529886))

MOVIE_MEAN_BASELINE = "WITH " + _BASE + """
SELECT a.user_id, a.movie_id, a.actual, avg(o.rating) AS prediction, count(o.rating) AS raters
FROM actuals a LEFT JOIN r o ON o.movie_id = a.movie_id AND o.user_id <> a.user_id
GROUP BY a.user_id, a.movie_id, a.actual"""


def _method_metrics(name: str, preds_sql: str) -> str:
    return ("WITH " + _BASE + preds_sql + _TARGET_SCORES + _METRICS.replace(
        "SELECT count(*) AS n", f"SELECT '{name}' AS method, count(*) AS n"))


BASELINE_VS_NEIGHBORS = "\nUNION ALL\n".join([
    "SELECT * FROM (" + _method_metrics("movie_mean", """,
preds AS (
  SELECT a.user_id, a.movie_id, avg(o.rating) AS prediction
  FROM actuals a JOIN r o ON o.movie_id = a.movie_id AND o.user_id <> a.user_id
  GROUP BY a.user_id, a.movie_id)""") + ")",
    "SELECT * FROM (" + _method_metrics("exhaustive", _search("exhaustive")) + ")",
    "SELECT * FROM (" + _method_metrics("blocked", _search("blocked")) + ")",
])


def _coverage(name: str, strategy: str) -> str:
    return ("WITH " + _BASE + _search(strategy) + _TARGET_SCORES + f"""
SELECT '{name}' AS strategy, count(*) AS targets, count(*) FILTER (WHERE has_prediction) AS predicted,
       CASE WHEN count(*) = 0 THEN 'NaN'::DOUBLE
            ELSE count(*) FILTER (WHERE has_prediction) / count(*) END AS coverage
FROM sc""")


PREDICTION_COVERAGE = ("SELECT * FROM (" + _coverage("exhaustive", "exhaustive") + ")\nUNION ALL\n"
                       + "SELECT * FROM (" + _coverage("blocked", "blocked") + ")")

NEIGHBOR_COUNTS = "WITH " + _BASE + _search("exhaustive") + _search("blocked", sfx="_b") + """,
ex AS (SELECT user_id, count(*) AS c FROM nb GROUP BY 1),
bl AS (SELECT user_id, count(*) AS c FROM nb_b GROUP BY 1),
users AS (SELECT DISTINCT user_id FROM split)
SELECT u.user_id, coalesce(ex.c, 0) AS exhaustive, coalesce(bl.c, 0) AS blocked
FROM users u LEFT JOIN ex ON u.user_id = ex.user_id LEFT JOIN bl ON u.user_id = bl.user_id"""

SIMILARITY_HISTOGRAM = "WITH " + _BASE + _search("exhaustive") + """,
b AS (SELECT CAST(least(9, floor(similarity * 10)) AS INTEGER) AS bucket, count(*) AS pairs FROM nb GROUP BY 1)
SELECT CAST(g.bucket AS INTEGER) AS bucket, coalesce(b.pairs, 0) AS pairs
FROM range(10) g(bucket) LEFT JOIN b ON b.bucket = g.bucket"""

MUTUAL_NEIGHBORS = "WITH " + _BASE + _search("exhaustive") + """
SELECT a.user_id AS user_a, a.neighbor_id AS user_b, a.similarity
FROM nb a JOIN nb b ON a.user_id = b.neighbor_id AND a.neighbor_id = b.user_id
WHERE a.user_id < a.neighbor_id"""

# ---------------------------------------------------------------- stored predictions

ESTIMATE_ERROR = _STORED + "\nSELECT count(*) AS n, coalesce(sum(relative_error), 0.0) AS sum_error FROM sc"
ESTIMATE_HITS = _STORED + """
SELECT count(*) FILTER (WHERE is_hit) AS correct, count(*) FILTER (WHERE NOT is_hit) AS wrong FROM sc"""
ESTIMATE_ERROR_SCORED_ONLY = (_STORED + "\nSELECT count(*) AS n, coalesce(sum(relative_error), 0.0) AS sum_error"
                              " FROM sc WHERE has_prediction AND has_actual")
ESTIMATE_HITS_SCORED_ONLY = _STORED + """
SELECT count(*) FILTER (WHERE is_hit) AS correct, count(*) FILTER (WHERE NOT is_hit) AS wrong
FROM sc WHERE has_prediction AND has_actual"""
ERROR_SUMMARIES_BY_USER = _STORED + """
SELECT user_id, count(*) AS n, sum(relative_error) AS sum_error, sum(relative_error) / count(*) AS mean_relative_error
FROM sc GROUP BY user_id"""
HIT_SUMMARIES_BY_ACTUAL = _STORED + """
SELECT actual, count(*) FILTER (WHERE is_hit) AS correct, count(*) FILTER (WHERE NOT is_hit) AS wrong
FROM sc GROUP BY actual"""
ERROR_SUMMARIES_BY_SHARD = _STORED + """,
ks AS (
  SELECT l.user_id, l.movie_id, min(l.shard) AS shard
  FROM plines l JOIN sp ON l.user_id = sp.user_id AND l.movie_id = sp.movie_id AND l.prediction = sp.prediction
  GROUP BY l.user_id, l.movie_id)
SELECT ks.shard, count(*) AS n, coalesce(sum(relative_error), 0.0) AS sum_error,
       count(*) FILTER (WHERE is_hit) AS correct, count(*) FILTER (WHERE NOT is_hit) AS wrong
FROM sc LEFT JOIN ks ON sc.user_id = ks.user_id AND sc.movie_id = ks.movie_id
GROUP BY ks.shard"""
SCORE_PREDICTION_LINES = _STORED + _METRICS

# ---------------------------------------------------------------- partials and raw lines

MEAN_RELATIVE_ERROR = "WITH " + _PARTIALS + """
SELECT run_id, sum(n) AS n, sum(sum_error) AS sum_error,
       CASE WHEN sum(n) = 0 THEN 'NaN'::DOUBLE ELSE sum(sum_error) / sum(n) END AS mean_relative_error
FROM epv GROUP BY run_id"""
HIT_TOTALS = "WITH " + _PARTIALS + "\nSELECT run_id, sum(correct) AS correct, sum(wrong) AS wrong FROM hpv GROUP BY run_id"
LOAD_ERROR_PARTIALS = "WITH " + _PARTIALS + "\nSELECT * FROM epv"
LOAD_HIT_PARTIALS = "WITH " + _PARTIALS + "\nSELECT * FROM hpv"
LOAD_RATING_LINES = "WITH " + _RATING_LINES + "\nSELECT * FROM rlv"
LOAD_PREDICTION_LINES = "WITH " + _PRED_LINES + "\nSELECT * FROM plines"
LOAD_NEIGHBOR_LINES = "WITH " + _NEIGHBOR_LINES + "\nSELECT * FROM nlv"
RATING_LINE_REJECTS = "WITH " + _RATING_LINES + """
SELECT shard, count(*) AS lines, count(*) FILTER (WHERE NOT ok) AS rejected,
       count(*) FILTER (WHERE regexp_replace(value, '\\s', '', 'g') = '') AS blank
FROM rlc GROUP BY shard"""
COMBINED_RATINGS = "WITH " + _RATING_LINES + """
SELECT user_id, movie_id, rating, shard, 'log' AS origin FROM movie_ratings WHERE rating IS NOT NULL
UNION ALL
SELECT user_id, movie_id, rating, shard, 'lines' AS origin FROM rlv"""
REFRESH_PROFILES_WITH_BATCH = ("WITH " + _RATING_LINES + ",\n" + _BASE.replace(
    "r AS (SELECT user_id, movie_id, rating FROM movie_ratings WHERE rating IS NOT NULL)",
    "r AS (SELECT user_id, movie_id, rating FROM movie_ratings WHERE rating IS NOT NULL "
    "UNION ALL SELECT user_id, movie_id, rating FROM rlv)") + BUILD_PROFILES.split(_BASE)[1])

# ---------------------------------------------------------------- blocks and the log

USER_BLOCKS = f"""
SELECT user_id, CAST({_block('user_id')} AS INTEGER) AS block,
       CAST(({_block('user_id')} + 1) % 10 AS INTEGER) AS next_block
FROM (SELECT DISTINCT user_id FROM movie_ratings)"""

BLOCK_SIZES = f"""
WITH r AS (SELECT user_id, movie_id, rating FROM movie_ratings WHERE rating IS NOT NULL),
u AS (SELECT user_id, count(*) AS n FROM r GROUP BY user_id),
q AS (SELECT DISTINCT user_id FROM rating_requests),
c AS (SELECT {_block('u.user_id')} AS block, count(*) AS users, sum(n) AS ratings, count(q.user_id) AS requested_users
      FROM u LEFT JOIN q ON u.user_id = q.user_id GROUP BY 1)
SELECT CAST(g.block AS INTEGER) AS block, coalesce(c.users, 0) AS users, CAST(coalesce(c.ratings, 0) AS BIGINT) AS ratings,
       coalesce(c.requested_users, 0) AS requested_users
FROM range(10) g(block) LEFT JOIN c ON c.block = g.block"""

MOVIE_RATING_STATS = """
SELECT movie_id, count(*) AS n_ratings, count(DISTINCT user_id) AS n_users, avg(rating) AS mean_rating,
       min(rating) AS min_rating, max(rating) AS max_rating
FROM movie_ratings WHERE rating IS NOT NULL GROUP BY movie_id"""

USER_RATING_STATS = """
SELECT user_id, count(*) AS n_ratings, count(DISTINCT movie_id) AS n_movies, avg(rating) AS mean_rating,
       min(rated_at) AS first_rated_at, max(rated_at) AS last_rated_at
FROM movie_ratings WHERE rating IS NOT NULL GROUP BY user_id"""

RATING_VALUE_COUNTS = """
SELECT shard, rating, count(*) AS n_rows, count(DISTINCT user_id) AS users,
       coalesce(rating < 0.5 OR rating > 5, false) AS out_of_range
FROM movie_ratings GROUP BY shard, rating"""

CONFLICTING_RATINGS = """
SELECT user_id, movie_id, count(*) AS n_rows, count(DISTINCT rating) AS n_values, min(rating) AS min_rating,
       max(rating) AS max_rating,
       arg_max(rating, (loaded_at, coalesce(epoch_us(rated_at), -9223372036854775807), rating)) AS latest_rating
FROM movie_ratings WHERE rating IS NOT NULL GROUP BY user_id, movie_id HAVING count(*) >= 2"""

REPEATED_RATING_ROWS = """
SELECT user_id, movie_id, rating, rated_at, loaded_at, shard, count(*) AS copies
FROM movie_ratings GROUP BY ALL HAVING count(*) >= 2"""

LATE_RATINGS = """
SELECT shard, count(*) AS n_rows,
       count(*) FILTER (WHERE epoch_us(loaded_at) - epoch_us(rated_at) > 172800000000::BIGINT) AS late,
       count(*) FILTER (WHERE rated_at IS NULL) AS no_rated_at,
       max(epoch_us(loaded_at) - epoch_us(rated_at)) / 86400e6 AS max_delay_days
FROM movie_ratings GROUP BY shard"""

MONTHLY_RATING_ACTIVITY = """
SELECT CAST(date_trunc('month', CAST(timezone('UTC', rated_at) AS DATE)) AS DATE) AS month,
       count(*) AS ratings, count(DISTINCT user_id) AS users, count(DISTINCT movie_id) AS movies,
       avg(rating) AS mean_rating
FROM movie_ratings WHERE rating IS NOT NULL AND rated_at IS NOT NULL GROUP BY 1"""

TOP_RATERS = """
WITH c AS (SELECT user_id, count(*) AS ratings FROM movie_ratings WHERE rating IS NOT NULL GROUP BY user_id)
SELECT CAST(row_number() OVER (ORDER BY ratings DESC, user_id) AS INTEGER) AS rank, user_id, ratings,
       ratings / (SELECT sum(ratings) FROM c) AS share
FROM c ORDER BY ratings DESC, user_id LIMIT 20"""

POPULAR_MOVIES = """
WITH c AS (SELECT movie_id, count(DISTINCT user_id) AS users FROM movie_ratings WHERE rating IS NOT NULL GROUP BY 1),
top AS (SELECT CAST(row_number() OVER (ORDER BY users DESC, movie_id) AS INTEGER) AS rank, movie_id, users
        FROM c ORDER BY users DESC, movie_id LIMIT 20)
SELECT top.rank, top.movie_id, top.users, t.title FROM top LEFT JOIN movie_titles t ON t.movie_id = top.movie_id"""

UNRATED_CATALOG_MOVIES = """
SELECT movie_id, title, release_year FROM movie_titles
WHERE movie_id NOT IN (SELECT movie_id FROM movie_ratings WHERE rating IS NOT NULL)"""

ORPHAN_RATING_MOVIES = """
SELECT movie_id, count(*) AS n_rows, count(DISTINCT user_id) AS n_users, min(loaded_at) AS first_loaded_at,
       max(loaded_at) AS last_loaded_at
FROM movie_ratings WHERE movie_id NOT IN (SELECT movie_id FROM movie_titles) GROUP BY movie_id"""

REQUEST_DIAGNOSTICS = """
WITH r AS (SELECT DISTINCT user_id, movie_id FROM movie_ratings WHERE rating IS NOT NULL),
last AS (SELECT user_id, max(line_no) AS last_line FROM rating_requests GROUP BY user_id),
items AS (SELECT line_no, user_id, unnest(list_distinct(movie_ids)) AS movie_id FROM rating_requests),
rated AS (SELECT i.line_no, count(*) AS n FROM items i JOIN r ON r.user_id = i.user_id AND r.movie_id = i.movie_id
          GROUP BY i.line_no)
SELECT q.line_no, q.user_id, q.line_no = l.last_line AS is_latest,
       CASE WHEN q.line_no <> l.last_line THEN l.last_line END AS replaced_by,
       CAST(len(q.movie_ids) AS INTEGER) AS n_items,
       CAST(len(list_distinct(q.movie_ids)) AS INTEGER) AS n_distinct,
       CAST(coalesce(rated.n, 0) AS INTEGER) AS n_rated,
       q.user_id IN (SELECT user_id FROM r) AS user_has_ratings
FROM rating_requests q JOIN last l ON q.user_id = l.user_id LEFT JOIN rated ON rated.line_no = q.line_no"""

_CANDIDATES = """
r AS (SELECT user_id, movie_id, rating FROM movie_ratings WHERE rating IS NOT NULL),
latest AS (SELECT user_id, arg_max(movie_ids, line_no) AS movie_ids FROM rating_requests GROUP BY user_id),
own AS (SELECT * FROM r WHERE user_id IN (SELECT user_id FROM latest)),
sims AS (
  SELECT o.user_id, v.user_id AS neighbor_id, 1.0 / (1.0 + sum((o.rating - v.rating) * (o.rating - v.rating)))
         AS similarity
  FROM own o JOIN r v ON v.movie_id = o.movie_id AND v.user_id <> o.user_id
  GROUP BY o.user_id, v.user_id)"""

PREDICT_UNSEEN_REQUESTS = "WITH " + _CANDIDATES + """,
req AS (SELECT DISTINCT user_id, movie_id
        FROM (SELECT user_id, unnest(movie_ids) AS movie_id FROM latest)
        WHERE user_id IN (SELECT user_id FROM own)),
unseen AS (SELECT * FROM req q
           WHERE NOT EXISTS (SELECT 1 FROM own o WHERE o.user_id = q.user_id AND o.movie_id = q.movie_id)),
votes AS (SELECT u.user_id, u.movie_id, s.similarity, v.rating
          FROM unseen u JOIN r v ON v.movie_id = u.movie_id
          JOIN sims s ON s.user_id = u.user_id AND s.neighbor_id = v.user_id)
SELECT user_id, movie_id, sum(similarity * rating) / sum(similarity) AS prediction, count(*) AS votes
FROM votes GROUP BY user_id, movie_id"""

TOP_MOVIE_RECOMMENDATIONS = "WITH " + _CANDIDATES + """,
cand AS (SELECT s.user_id, v.movie_id, s.similarity, v.rating
         FROM sims s JOIN r v ON v.user_id = s.neighbor_id
         WHERE NOT EXISTS (SELECT 1 FROM own o WHERE o.user_id = s.user_id AND o.movie_id = v.movie_id)),
agg AS (SELECT user_id, movie_id, sum(similarity * rating) / sum(similarity) AS prediction, count(*) AS votes
        FROM cand GROUP BY user_id, movie_id),
ranked AS (SELECT *, row_number() OVER (PARTITION BY user_id
                                        ORDER BY round(prediction, 9) DESC, votes DESC, movie_id) AS rank
           FROM agg)
SELECT user_id, CAST(rank AS INTEGER) AS rank, movie_id, prediction, votes FROM ranked WHERE rank <= 10"""

LATEST_RATINGS = """
SELECT user_id, movie_id,
       arg_max(rating, (loaded_at, coalesce(epoch_us(rated_at), -9223372036854775807), rating)) AS rating,
       max(loaded_at) AS loaded_at, count(*) AS n_rows
FROM movie_ratings WHERE rating IS NOT NULL GROUP BY user_id, movie_id"""

EVALUATE_RECOMMENDER_DEDUPLICATED = _chain().replace(
    "r AS (SELECT user_id, movie_id, rating FROM movie_ratings WHERE rating IS NOT NULL)",
    "r AS (SELECT user_id, movie_id, arg_max(rating, (loaded_at, coalesce(epoch_us(rated_at), "
    "-9223372036854775807), rating)) AS rating FROM movie_ratings WHERE rating IS NOT NULL "
    "GROUP BY user_id, movie_id)", 1) + _METRICS

NEIGHBOR_LINES_AGREEMENT = ("WITH " + _NEIGHBOR_LINES + "," + _BASE + _search("exhaustive") + """,
st AS (SELECT user_id, neighbor_id, count(*) AS stored_lines, max(similarity) AS stored_similarity
       FROM nlv GROUP BY user_id, neighbor_id),
rc AS (SELECT user_id, neighbor_id, similarity AS recomputed_similarity FROM nb
       WHERE user_id IN (SELECT user_id FROM st))
SELECT coalesce(st.user_id, rc.user_id) AS user_id, coalesce(st.neighbor_id, rc.neighbor_id) AS neighbor_id,
       coalesce(st.stored_lines, 0) AS stored_lines, st.stored_similarity, rc.recomputed_similarity,
       CASE WHEN st.stored_lines IS NULL THEN 'recomputed_only'
            WHEN rc.recomputed_similarity IS NULL THEN 'stored_only' ELSE 'both' END AS status
FROM st FULL OUTER JOIN rc ON st.user_id = rc.user_id AND st.neighbor_id = rc.neighbor_id""")

# Queries whose result is all scalar columns, by job name.
# ---------------------------------------------------------------- raw text in, other states of the log

USER_ERROR_PROFILE = _chain() + """
SELECT s.user_id, s.n_history, coalesce(k.neighbors, 0) AS neighbors, coalesce(e.n, 0) AS n,
       coalesce(e.predicted, 0) AS predicted, coalesce(e.error / e.n, 'NaN'::DOUBLE) AS mean_relative_error
FROM (SELECT user_id, count(*) FILTER (WHERE NOT is_target) AS n_history FROM split GROUP BY user_id) s
LEFT JOIN (SELECT user_id, count(*) AS neighbors FROM nb GROUP BY user_id) k ON k.user_id = s.user_id
LEFT JOIN (SELECT user_id, count(*) AS n, count(*) FILTER (WHERE has_prediction) AS predicted,
                  sum(relative_error) AS error FROM sc GROUP BY user_id) e ON e.user_id = s.user_id"""

_REQUEST_LINES = f"""
rq AS (SELECT line_id, received_at, list_transform(string_split(value, ','),
              lambda x: regexp_replace(x, '^\\s+|\\s+$', '', 'g')) AS f FROM request_lines),
rqv AS (SELECT line_id, received_at, TRY_CAST(f[1] AS BIGINT) AS user_id, list_filter(f[2:], lambda x: x <> '') AS movie_ids
        FROM rq WHERE regexp_full_match(f[1], '{INT}') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL)"""
LOAD_REQUEST_LINES = "WITH " + _REQUEST_LINES + "\nSELECT * FROM rqv"

_LOG = "SELECT user_id, movie_id, rating FROM movie_ratings WHERE rating IS NOT NULL"
_LATEST = "SELECT user_id, arg_max(movie_ids, line_no) AS movie_ids FROM rating_requests GROUP BY user_id"

EVALUATE_TEXT_INPUTS = ("WITH " + _RATING_LINES + "," + _REQUEST_LINES + "," + _BASE
                        .replace(_LOG, "SELECT user_id, movie_id, rating FROM rlv")
                        .replace(_LATEST, "SELECT user_id, arg_max(movie_ids, line_id) AS movie_ids FROM rqv GROUP BY user_id")
                        + _search() + _TARGET_SCORES + """
SELECT sc.user_id, sc.movie_id, coalesce(v.votes, 0) AS votes, sc.prediction, sc.actual, sc.is_hit
FROM sc LEFT JOIN (SELECT user_id, movie_id, count(*) AS votes FROM votes GROUP BY user_id, movie_id) v
  ON v.user_id = sc.user_id AND v.movie_id = sc.movie_id""")


def _voted(extra: str) -> str:
    """Predictions with their number of votes, over the log and ``extra`` ratings."""
    return ("(WITH " + _BASE.replace(_LOG, _LOG + extra) + _search() + """
SELECT user_id, movie_id, sum(similarity * rating) / sum(similarity) AS p, count(*) AS n
FROM votes GROUP BY user_id, movie_id)""")


BATCH_PREDICTION_SHIFT = "WITH " + _RATING_LINES + f"""
SELECT coalesce(b.user_id, a.user_id) AS user_id, coalesce(b.movie_id, a.movie_id) AS movie_id,
       b.p AS before, a.p AS after, coalesce(b.n, 0) AS votes_before, coalesce(a.n, 0) AS votes_after
FROM {_voted('')} b
FULL JOIN {_voted(' UNION ALL SELECT user_id, movie_id, rating FROM rlv')} a
  ON b.user_id = a.user_id AND b.movie_id = a.movie_id"""

REPLAY_REQUESTS = "WITH " + _REQUEST_LINES + """,
r AS (SELECT * FROM movie_ratings WHERE isfinite(rating) AND rated_at IS NOT NULL),
asked AS (
  SELECT DISTINCT q.line_id, q.received_at, q.user_id, q.movie_id
  FROM (SELECT line_id, received_at, user_id, unnest(movie_ids) AS movie_id FROM rqv) q
  WHERE NOT EXISTS (SELECT 1 FROM r WHERE r.user_id = q.user_id AND r.movie_id = q.movie_id
                    AND r.rated_at <= q.received_at)),
sim AS (
  SELECT q.line_id, v.user_id AS neighbor_id, 1 / (1 + sum((u.rating - v.rating) * (u.rating - v.rating))) AS s
  FROM rqv q JOIN r u ON u.user_id = q.user_id AND u.rated_at <= q.received_at
  JOIN r v ON v.movie_id = u.movie_id AND v.user_id <> u.user_id AND v.rated_at <= q.received_at
  GROUP BY q.line_id, v.user_id),
p AS (
  SELECT a.line_id, a.movie_id, count(*) AS votes, sum(s * v.rating) / sum(s) AS prediction
  FROM asked a JOIN r v ON v.movie_id = a.movie_id AND v.rated_at <= a.received_at
  JOIN sim ON sim.line_id = a.line_id AND sim.neighbor_id = v.user_id GROUP BY a.line_id, a.movie_id)
SELECT a.line_id, a.user_id, a.movie_id, coalesce(p.votes, 0) AS votes, p.prediction,
       (SELECT arg_min(l.rating, (l.rated_at, -l.rating)) FROM r l
        WHERE l.user_id = a.user_id AND l.movie_id = a.movie_id AND l.rated_at > a.received_at) AS actual
FROM asked a LEFT JOIN p ON p.line_id = a.line_id AND p.movie_id = a.movie_id"""

SCALAR = {
    "user_error_profile": USER_ERROR_PROFILE,
    "evaluate_text_inputs": EVALUATE_TEXT_INPUTS,
    "batch_prediction_shift": BATCH_PREDICTION_SHIFT,
    "replay_requests": REPLAY_REQUESTS,
    "predict_ratings": PREDICT_RATINGS,
    "estimate_error": ESTIMATE_ERROR,
    "estimate_hits": ESTIMATE_HITS,
    "mean_relative_error": MEAN_RELATIVE_ERROR,
    "hit_totals": HIT_TOTALS,
    "evaluate_recommender": EVALUATE_RECOMMENDER,
    "evaluate_recommender_blocked": EVALUATE_RECOMMENDER_BLOCKED,
    "strategy_comparison": STRATEGY_COMPARISON,
    "per_movie_error": PER_MOVIE_ERROR,
    "relative_error_histogram": RELATIVE_ERROR_HISTOGRAM,
    "worst_predictions": WORST_PREDICTIONS,
    "tolerance_sweep": TOLERANCE_SWEEP,
    "block_width_sweep": BLOCK_WIDTH_SWEEP,
    "predictions_with_titles": PREDICTIONS_WITH_TITLES,
    "unrated_catalog_movies": UNRATED_CATALOG_MOVIES,
    "orphan_rating_movies": ORPHAN_RATING_MOVIES,
    "conflicting_ratings": CONFLICTING_RATINGS,
    "top_raters": TOP_RATERS,
    "popular_movies": POPULAR_MOVIES,
    "predict_requested_ratings": PREDICT_REQUESTED_RATINGS,
    "predict_requested_ratings_blocked": PREDICT_REQUESTED_RATINGS_BLOCKED,
    "load_rating_lines": LOAD_RATING_LINES,
    "load_prediction_lines": LOAD_PREDICTION_LINES,
    "load_error_partials": LOAD_ERROR_PARTIALS,
    "load_hit_partials": LOAD_HIT_PARTIALS,
    "rating_line_rejects": RATING_LINE_REJECTS,
    "combined_ratings": COMBINED_RATINGS,
    "evaluate_recommender_history_only": EVALUATE_RECOMMENDER_HISTORY_ONLY,
    "estimate_error_scored_only": ESTIMATE_ERROR_SCORED_ONLY,
    "estimate_hits_scored_only": ESTIMATE_HITS_SCORED_ONLY,
    "error_summaries_by_user": ERROR_SUMMARIES_BY_USER,
    "hit_summaries_by_actual": HIT_SUMMARIES_BY_ACTUAL,
    "user_blocks": USER_BLOCKS,
    "block_sizes": BLOCK_SIZES,
    "repeated_rating_rows": REPEATED_RATING_ROWS,
    "late_ratings": LATE_RATINGS,
    "monthly_rating_activity": MONTHLY_RATING_ACTIVITY,
    "mutual_neighbors": MUTUAL_NEIGHBORS,
    "movie_mean_baseline": MOVIE_MEAN_BASELINE,
    "baseline_vs_neighbors": BASELINE_VS_NEIGHBORS,
    "score_prediction_lines": SCORE_PREDICTION_LINES,
    "error_summaries_by_shard": ERROR_SUMMARIES_BY_SHARD,
    "movie_rating_stats": MOVIE_RATING_STATS,
    "user_rating_stats": USER_RATING_STATS,
    "rating_value_counts": RATING_VALUE_COUNTS,
    "request_diagnostics": REQUEST_DIAGNOSTICS,
    "profile_sizes": PROFILE_SIZES,
    "neighbor_counts": NEIGHBOR_COUNTS,
    "similarity_histogram": SIMILARITY_HISTOGRAM,
    "prediction_vote_counts": PREDICTION_VOTE_COUNTS,
    "prediction_coverage": PREDICTION_COVERAGE,
    "predict_unseen_requests": PREDICT_UNSEEN_REQUESTS,
    "top_movie_recommendations": TOP_MOVIE_RECOMMENDATIONS,
    "evaluate_recommender_loose": EVALUATE_RECOMMENDER_LOOSE,
    "latest_ratings": LATEST_RATINGS,
    "evaluate_recommender_deduplicated": EVALUATE_RECOMMENDER_DEDUPLICATED,
    "neighbor_lines_agreement": NEIGHBOR_LINES_AGREEMENT,
}

# Queries with array columns; compared after sorting the arrays' entries.
NESTED = {
    "load_request_lines": LOAD_REQUEST_LINES,
    "build_profiles": BUILD_PROFILES,
    "user_similarity": USER_SIMILARITY,
    "blocked_user_similarity": BLOCKED_USER_SIMILARITY,
    "loose_user_similarity": LOOSE_USER_SIMILARITY,
    "history_only_similarity": HISTORY_ONLY_SIMILARITY,
    "user_rating_vectors": USER_RATING_VECTORS,
    "load_neighbor_lines": LOAD_NEIGHBOR_LINES,
    "refresh_profiles_with_batch": REFRESH_PROFILES_WITH_BATCH,
}
