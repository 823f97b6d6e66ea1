"""kinrate: user-based collaborative filtering and its offline evaluation on Spark.

Given (user, movie, rating) rows and, per user, a list of movies whose ratings are
held out, kinrate finds similar users, predicts each held-out rating as the
similarity-weighted mean of the similar users' ratings, and scores the predictions
against the true ratings. Every step is a DataFrame -> DataFrame function built from
Spark's own expressions, so Catalyst plans, prunes and partitions the work.

Subpackages:

* ``sources``   -- Parquet tables, raw text lines (with quarantine) and text folders.
* ``functions`` -- column expressions shared by the operators (parsing, scoring, blocks).
* ``operators`` -- table-level building blocks: profiles, similarity, prediction,
  evaluation, descriptive statistics, approximate aggregates, graphs, factor models.
* ``plans``     -- whole jobs: one function per query over a folder of tables, staged
  chains that write text between stages, and restartable batched searches.
* ``streaming`` -- Structured Streaming versions of the loading, counting and scoring jobs.
"""

__version__ = "0.1.0"
