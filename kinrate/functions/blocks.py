"""User-id blocks for the blocked neighbor search.

Users are labelled by contiguous id ranges of a fixed width. Ids from 1 to
``(blocks - 1) * width`` fall in blocks ``0 .. blocks - 2`` by ``(id - 1) div width``
(upper bounds inclusive); every other id -- 0, negative ids and ids past the end --
falls in the last, open-ended block.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Block width and block count of the blocked neighbor search: 10 blocks of 264,943 ids,
# sized for user ids up to about 2.65 million.
BLOCK_WIDTH = 264943
BLOCK_COUNT = 10


def user_block(user_id: Column | str, width: int | Column = BLOCK_WIDTH, blocks: int = BLOCK_COUNT) -> Column:
    """The block of a user id, as an int in ``0 .. blocks - 1``; ``width`` may be a column."""
    x = F.col(user_id) if isinstance(user_id, str) else user_id
    w = width if isinstance(width, Column) else F.lit(width)
    in_range = (x > 0) & (x <= w * F.lit(blocks - 1))
    return (F.when(in_range, F.floor((x - 1) / w))
            .otherwise(F.lit(blocks - 1))
            .cast("int"))


def shifted_block(block: Column | str, shift: int, blocks: int = BLOCK_COUNT) -> Column:
    """The block ``shift`` places after ``block``, wrapping from the last to the first."""
    b = F.col(block) if isinstance(block, str) else block
    return F.pmod(b + F.lit(shift), F.lit(blocks)).cast("int")
