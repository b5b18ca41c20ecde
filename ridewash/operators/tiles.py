"""Comparing every station with every other in tiles of bounded size."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TILE_ROWS = 1024
TILE = ["tile_row", "tile_column"]


def in_tiles(left: DataFrame, right: DataFrame, key: str, tile_rows: int = TILE_ROWS) -> tuple[DataFrame, DataFrame]:
    """Both tables with tile numbers, such that each pair of their rows shares exactly one tile.

    For results that are defined over all pairs of stations.  A tile holds about ``tile_rows`` rows of
    each side, so the work spreads over many tasks, none of which sees a whole table.  ``key`` is unique.
    """
    strips = [max(1, math.ceil(side.count() / tile_rows)) for side in (left, right)]
    own = [F.pmod(F.xxhash64(key), F.lit(n)).cast("int") for n in strips]
    every = [F.explode(F.sequence(F.lit(0), F.lit(n - 1))) for n in strips]
    return (
        left.withColumn("tile_row", own[0]).withColumn("tile_column", every[1]),
        right.withColumn("tile_row", every[0]).withColumn("tile_column", own[1]),
    )
