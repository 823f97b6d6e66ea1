"""Neighbor search: how similar each requested user is to every other user.

For a requested user u and another user v, the squared distance is summed over every
pair of a rating of u and a rating of v on the same movie (repeated rating rows give
repeated pairs), and the similarity is ``1 / (1 + d)``. The neighbor's *evidence* is
v's ratings of u's target movies, one entry per (target rating of u, rating of v) pair;
these are the votes that later predict u's held-out ratings.

Plan shape. The requested users' ratings are a small share of the log, so they go to every
task, and the log is dealt by neighbor. All ratings that u and v share then meet in one task,
which sums them in place: of the co-ratings, by far the largest intermediate, none is shuffled
or written, only the log is. Both sides are collapsed to distinct rows with a weight first, so
repeated rows -- the signed-out user 0 rates the same movies over and over -- multiply a weight
instead of the join output.

Where only a pair's distance is wanted, requested users stand side by side in *lanes*: one row holds
the ratings that ``LANE`` of them gave a movie, so one row of the log meets them all at once, and
the sums of a neighbor and a lane are one row as well. Most co-ratings are on history movies and go
this way. Those on target movies, which become the evidence, are few and stay rows of their own.

The blocked search restricts v to one id block per u; the block is part of the join
key, so it prunes the join itself rather than filtering its output.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kinrate.functions.blocks import BLOCK_COUNT, BLOCK_WIDTH, shifted_block, user_block
from kinrate.functions.scoring import similarity_from_distance
from kinrate.session import stored


def requested_side(split: DataFrame) -> DataFrame:
    """Flagged ratings of requested users collapsed to a ``weight`` per distinct row."""
    return (split.groupBy("user_id", "movie_id", "rating", "is_target")
            .agg(F.count("*").alias("weight")))


# Requested users' ratings that are sent to every task at once, some 100 bytes each.
MAX_BROADCAST_RATINGS = 2_000_000
# Co-ratings that one task forms; it keeps a sum for each pair of users among them.
TASK_CO_RATINGS = 4_000_000


def neighbor_side(ratings: DataFrame, *more: Column | str) -> DataFrame:
    """The log's rows as neighbors' ratings, with the columns ``more``."""
    return ratings.select(F.col("user_id").alias("neighbor_id"), "movie_id", F.col("rating").alias("neighbor_rating"), *more)


def deal_neighbors(own: DataFrame, log: DataFrame, keys: list[str]) -> DataFrame:
    """The distinct rows of ``log`` with their ``neighbor_weight``, all rows of a neighbor in one task.

    There are as many tasks as the co-ratings with ``own`` on ``keys`` call for.
    """
    partners = F.broadcast(own.groupBy(*keys).agg(F.count("*").alias("_n")))
    met = log.join(partners, keys).agg(F.sum("_n")).first()[0] or 0
    tasks = max(log.sparkSession.sparkContext.defaultParallelism, -(-met // TASK_CO_RATINGS))
    # In the order of neighbors, a task works on the sums of one neighbor at a time.
    return (log.groupBy(*log.columns).agg(F.count("*").alias("neighbor_weight"))
            .repartition(tasks, "neighbor_id").sortWithinPartitions("neighbor_id"))


def meet_neighbors(own: DataFrame, log: DataFrame, keys: list[str]) -> DataFrame:
    """``own`` joined with other users' rows of ``log`` on ``keys``, all rows of a neighbor in one task.

    ``weight`` becomes the number of rating pairs that a row stands for. Sums by neighbor need no
    further shuffle. Where ``own`` is too large to be sent to every task, Spark shuffles both sides.
    Store ``own`` first, as its rows are counted here.
    """
    if own.count() <= MAX_BROADCAST_RATINGS:
        own, rows = F.broadcast(own), deal_neighbors(own, log, keys)
    else:
        rows = log.groupBy(*log.columns).agg(F.count("*").alias("neighbor_weight"))
    return (rows.join(own, keys).where(F.col("user_id") != F.col("neighbor_id"))
            .withColumn("weight", F.col("weight") * F.col("neighbor_weight")).drop("neighbor_weight"))


def meet_log(own: DataFrame, ratings: DataFrame) -> DataFrame:
    """The requested side paired with every other user's ratings of the same movies."""
    return meet_neighbors(own, neighbor_side(ratings), ["movie_id"])


def block_sides(own: DataFrame, ratings: DataFrame, width: int, blocks: int, shift: int) -> tuple[DataFrame, DataFrame]:
    """The requested side and the log as neighbors' ratings, both with the ``block`` on which they meet."""
    return (own.withColumn("block", shifted_block(user_block("user_id", width, blocks), shift, blocks)),
            neighbor_side(ratings).withColumn("block", user_block("neighbor_id", width, blocks)))


def meet_block(own: DataFrame, ratings: DataFrame, width: int, blocks: int, shift: int) -> DataFrame:
    """As :func:`meet_log`, with users of one id block only."""
    return meet_neighbors(*block_sides(own, ratings, width, blocks, shift), ["movie_id", "block"]).drop("block")


def co_ratings(split: DataFrame, ratings: DataFrame) -> DataFrame:
    """Every (u, v, movie) where requested u and another user v rated the same movie.

    Columns: user_id, neighbor_id, movie_id, rating, neighbor_rating, is_target, weight.
    """
    return meet_log(stored(requested_side(split), "requested-ratings"), ratings)


def blocked_co_ratings(split: DataFrame, ratings: DataFrame, width: int = BLOCK_WIDTH,
                       blocks: int = BLOCK_COUNT, shift: int = 1) -> DataFrame:
    """As :func:`co_ratings`, but v only from the block ``shift`` after u's block."""
    return meet_block(stored(requested_side(split), "requested-ratings"), ratings, width, blocks, shift)


PAIR = ["user_id", "neighbor_id"]


def sq_difference() -> Column:
    return F.col("weight") * (F.col("rating") - F.col("neighbor_rating")) * (F.col("rating") - F.col("neighbor_rating"))


def pair_distances(co: DataFrame) -> DataFrame:
    """One row per (u, v) of ``co``: distances and pair counts, over targets and history.

    * ``sq_distance``: sum of squared differences over all shared rating pairs;
    * ``sq_distance_history``: the same over u's history ratings only;
    * ``n_targets`` / ``n_history``: shared pairs on u's target / history movies.
    """
    t, w, d = F.col("is_target"), F.col("weight"), sq_difference()
    return (co.groupBy(*PAIR)
            .agg(F.sum(d).alias("sq_distance"),
                 F.coalesce(F.sum(F.when(~t, d)), F.lit(0.0)).alias("sq_distance_history"),
                 F.coalesce(F.sum(F.when(t, w)), F.lit(0)).alias("n_targets"),
                 F.coalesce(F.sum(F.when(~t, w)), F.lit(0)).alias("n_history")))


def target_entries(co: DataFrame) -> DataFrame:
    """Equal (movie, neighbor's rating) entries of each pair as one row with their weight and distance.

    A neighbor who rates one movie over and over adds a weight here, not rows.
    """
    return (co.where("is_target").groupBy(*PAIR, "movie_id", F.col("neighbor_rating").alias("rating"))
            .agg(F.sum("weight").alias("weight"), F.sum(sq_difference()).alias("sq_distance")))


def _repeated(entries: str) -> Column:
    """The evidence of a list of entries: each repeated by its weight, sorted."""
    return F.array_sort(F.flatten(F.transform(entries, lambda e: F.array_repeat(
        F.struct(e["movie_id"].alias("movie_id"), e["rating"].alias("rating")), e["weight"].cast("int")))))


def neighbor_evidence(co: DataFrame) -> DataFrame:
    """(user_id, neighbor_id, evidence): the neighbor's ratings of the user's target movies,
    one entry per (target rating of u, rating of v) pair, sorted."""
    return (target_entries(co).groupBy(*PAIR)
            .agg(F.collect_list(F.struct("movie_id", "rating", "weight")).alias("_entries"))
            .select(*PAIR, _repeated("_entries").alias("evidence")))


def pair_sums(co: DataFrame, keys: list[str] = PAIR, *more: Column) -> DataFrame:
    """The few rows that make up each pair of ``co``: (keys, movie_id, rating, weight, sq_distance).

    The pair's history is summed to one row, without a movie, and its target entries to one row per
    movie and neighbor's rating. ``more`` are further columns to group by.
    """
    on_target = F.col("is_target")
    return (co.groupBy(*keys, F.when(on_target, F.col("movie_id")).alias("movie_id"),
                       F.when(on_target, F.col("neighbor_rating")).alias("rating"), *more)
            .agg(F.sum("weight").alias("weight"), F.sum(sq_difference()).alias("sq_distance")))


def similar_votes(sums: DataFrame, searcher: str = "user_id") -> DataFrame:
    """The target entries of :func:`pair_sums` with their pair's ``similarity``, where it has shared ratings."""
    distance = F.sum("sq_distance").over(Window.partitionBy(searcher, "neighbor_id"))
    return (sums.withColumn("similarity", similarity_from_distance(distance))
            .where("movie_id IS NOT NULL AND similarity IS NOT NULL"))


# Requested users whose ratings of a movie share a row.
LANE = 16
# Requested users' ratings that are sent to every task in lanes; one alone in its row takes some 200 bytes.
MAX_LANE_RATINGS = 1_000_000


def in_lanes(own: DataFrame, within: list[str]) -> DataFrame:
    """``own``, stored with the ``lane`` of each user and their ``slot`` in it, numbered among equal ``within``."""
    users = own.select("user_id", *within).distinct()
    number = F.row_number().over(Window.partitionBy(*within).orderBy("user_id")) - 1
    users = users.select("user_id", F.floor(number / LANE).cast("int").alias("lane"), (number % LANE).alias("slot"))
    return stored(own.join(F.broadcast(users), "user_id"), "requested-lanes")


def lane_distances(own: DataFrame, rows: DataFrame, keys: list[str]) -> DataFrame:
    """(neighbor_id, distances): per lane the squared distances to its users, null without a shared rating.

    ``own`` comes from :func:`in_lanes`, ``rows`` from :func:`deal_neighbors`.
    """
    # A user's second rating of a movie, or one with another weight, goes to a row of its own.
    nth = F.row_number().over(Window.partitionBy("user_id", "movie_id").orderBy("rating"))
    side = (own.withColumn("nth", nth).groupBy(*keys, "lane", "weight", "nth")
            .agg(*[F.max(F.when(F.col("slot") == i, F.col("rating"))).alias(f"rating{i}") for i in range(LANE)]))

    def distance(i: int) -> Column:
        difference = F.col(f"rating{i}") - F.col("neighbor_rating")
        return F.sum(F.col("weight") * F.col("neighbor_weight") * difference * difference).alias(f"distance{i}")

    sums = (rows.join(F.broadcast(side.drop("nth")), keys)
            .groupBy("neighbor_id", "lane").agg(*[distance(i) for i in range(LANE)]))
    lane = F.struct("lane", F.array(*[f"distance{i}" for i in range(LANE)]))
    return sums.groupBy("neighbor_id").agg(F.map_from_entries(F.collect_list(lane)).alias("distances"))


def candidate_pairs(split: DataFrame, ratings: DataFrame, **block: int) -> DataFrame:
    """Every (u, v) that share a target movie: (user_id, neighbor_id, sq_distance, sq_distance_history, evidence).

    ``sq_distance_history`` is null for pairs without a shared history movie. With ``width``, ``blocks``
    and ``shift``, v comes only from the block ``shift`` after u's. The requested side is stored in the
    session's shared folder; the rest stays lazy.
    """
    own, log, within = stored(requested_side(split), "requested-ratings"), neighbor_side(ratings), []
    if block:
        (own, log), within = block_sides(own, ratings, **block), ["block"]
    keys = ["movie_id", *within]
    rows, own = deal_neighbors(own, log, keys), in_lanes(own, within)
    parts = max(1, -(-own.count() // MAX_LANE_RATINGS))
    found = [_lane_pairs(own.where(F.col("lane") % parts == part) if parts > 1 else own, rows, keys) for part in range(parts)]
    return reduce(DataFrame.unionByName, found)


def _lane_pairs(own: DataFrame, rows: DataFrame, keys: list[str]) -> DataFrame:
    """The pairs of :func:`candidate_pairs` for the requested users in ``own``."""
    weight, difference = F.col("weight") * F.col("neighbor_weight"), F.col("rating") - F.col("neighbor_rating")
    entries = (rows.join(F.broadcast(own.where("is_target")), keys).where("user_id <> neighbor_id")
               .select(*PAIR, "lane", "slot", "movie_id", F.col("neighbor_rating").alias("rating"), weight.alias("weight"),
                       (weight * difference * difference).alias("sq_distance")))
    past = lane_distances(own.where("NOT is_target"), rows, keys).hint("merge")  # both sides lie by neighbor already
    return (entries.join(past, "neighbor_id", "left")
            .withColumn("past", F.get(F.try_element_at("distances", "lane"), F.col("slot")))
            .groupBy(*PAIR)
            .agg((F.sum("sq_distance") + F.coalesce(F.first("past"), F.lit(0.0))).alias("sq_distance"),
                 F.first("past").alias("sq_distance_history"),
                 F.collect_list(F.struct("movie_id", "rating", "weight")).alias("_entries"))
            .withColumn("evidence", _repeated("_entries")).drop("_entries"))


def assign_user_blocks(df: DataFrame, column: str = "user_id", width: int = BLOCK_WIDTH,
                       blocks: int = BLOCK_COUNT, shift: int = 0, into: str = "block") -> DataFrame:
    """Label rows by the id block of ``column`` (upper bounds inclusive; ids <= 0 or past
    the end go to the last block), moved ``shift`` blocks on with wrap-around."""
    return df.withColumn(into, shifted_block(user_block(column, width, blocks), shift, blocks))


def similarity_scores(distances: DataFrame, distance: str = "sq_distance") -> DataFrame:
    """Add ``similarity = 1 / (1 + distance)`` to a table of squared distances."""
    return distances.withColumn("similarity", similarity_from_distance(distance))


def eligible_neighbors(pairs: DataFrame, require_history: bool = True) -> DataFrame:
    """Pairs that share a target movie, and with ``require_history`` also a history movie."""
    cond = F.col("n_targets") > 0
    if require_history:
        cond = cond & (F.col("n_history") > 0)
    return pairs.where(cond)


def _neighbors(pairs: DataFrame, distance: str) -> DataFrame:
    return pairs.select("user_id", "neighbor_id",
                        similarity_from_distance(distance).alias("similarity"), "evidence")


def user_similarity(split: DataFrame, ratings: DataFrame, include_targets: bool = True,
                    require_history: bool = True) -> DataFrame:
    """Exhaustive neighbor search over all users.

    ``include_targets=False`` measures distance over u's history only, so the held-out
    ratings cannot leak into the similarity (it always requires shared history).
    ``require_history=False`` keeps every user who shares a target movie.
    """
    strategy = "history_only" if not include_targets else "exhaustive" if require_history else "loose"
    return neighbors_from_pairs(candidate_pairs(split, ratings), strategy)


def blocked_user_similarity(split: DataFrame, ratings: DataFrame, width: int = BLOCK_WIDTH,
                            blocks: int = BLOCK_COUNT, shift: int = 1) -> DataFrame:
    """Neighbor search within one id block: v in the block ``shift`` after u's, sharing a target."""
    return _neighbors(candidate_pairs(split, ratings, width=width, blocks=blocks, shift=shift), "sq_distance")


def neighbors_from_pairs(pairs: DataFrame, strategy: str = "exhaustive", width: int = BLOCK_WIDTH,
                         blocks: int = BLOCK_COUNT, shift: int = 1) -> DataFrame:
    """Neighbors of one strategy ('exhaustive', 'loose', 'history_only', 'blocked') from the pair table."""
    if strategy == "exhaustive":
        return _neighbors(pairs.where("sq_distance_history IS NOT NULL"), "sq_distance")
    if strategy == "loose":
        return _neighbors(pairs, "sq_distance")
    if strategy == "history_only":
        return _neighbors(pairs.where("sq_distance_history IS NOT NULL"), "sq_distance_history")
    if strategy == "blocked":
        in_block = (user_block("neighbor_id", width, blocks)
                    == shifted_block(user_block("user_id", width, blocks), shift, blocks))
        return _neighbors(pairs.where(in_block), "sq_distance")
    raise ValueError(f"unknown strategy {strategy!r}")


def blocked_sweep(pairs: DataFrame, widths: tuple[int, ...], blocks: int = BLOCK_COUNT, shift: int = 1) -> DataFrame:
    """Blocked neighbors for several block widths from one pair table: (width, user_id, neighbor_id,
    similarity, evidence). A pair has a row for each width that puts v in the block after u's."""
    met = [F.when(user_block("neighbor_id", w, blocks) == shifted_block(user_block("user_id", w, blocks), shift, blocks),
                  F.lit(w).cast("bigint")) for w in widths]
    return (pairs.select("*", F.explode(F.array_compact(F.array(*met))).alias("width"))
            .select("width", *PAIR, similarity_from_distance("sq_distance").alias("similarity"), "evidence"))
