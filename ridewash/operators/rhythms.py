"""Stations used alike over the day and week."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridewash.operators.tiles import TILE, TILE_ROWS, in_tiles
from ridewash.session import stored

# Departures and arrivals, on workdays and at weekends, by hour.
SLOTS = 2 * 2 * 24


def station_rhythms(cleaned: DataFrame) -> DataFrame:
    """Each station's departures and arrivals by hour, workdays and weekends apart, as an array of 96 counts."""
    slot = lambda moment, first: F.when(F.weekday(moment) < 5, first).otherwise(first + 24) + F.hour(moment)
    ends = F.array(
        F.struct(F.col("start_station_name_3").alias("station"), slot("started_at", 0).alias("slot")),
        F.struct(F.col("end_station_name_3").alias("station"), slot("ended_at", 48).alias("slot")),
    )
    counts = cleaned.select(F.inline(ends)).groupBy("station", "slot").agg(F.count("*").cast("double").alias("n"))
    by_slot = counts.groupBy("station").agg(F.map_from_entries(F.collect_list(F.struct("slot", "n"))).alias("n"))
    all_slots = F.sequence(F.lit(0), F.lit(SLOTS - 1))
    return by_slot.select("station", F.transform(all_slots, lambda s: F.coalesce(F.col("n")[s], F.lit(0.0))).alias("rhythm"))


def most_alike(rhythms: DataFrame, matches: int = 10, tile_rows: int = TILE_ROWS) -> DataFrame:
    """The ``matches`` other stations whose rhythms have the highest cosine similarity to each station's.

    The search is exact: rhythms of small stations are too noisy for an index to find their neighbours.
    Its work grows with the number of stations squared, whatever the number of rides.  Each tile returns
    only the best few of its columns for each of its rows.
    """

    def best(rows: pd.DataFrame, columns: pd.DataFrame) -> pd.DataFrame:
        if rows.empty or columns.empty:
            return pd.DataFrame(columns=["station", "alike_station", "similarity"], dtype=object)
        a, b = (np.stack(side["rhythm"]) for side in (rows, columns))
        similarity = (a / np.linalg.norm(a, axis=1, keepdims=True)) @ (b / np.linalg.norm(b, axis=1, keepdims=True)).T
        names, others = rows["station"].to_numpy(), columns["station"].to_numpy()
        similarity[names[:, None] == others[None, :]] = -1
        top = np.argsort(-similarity, axis=1, kind="stable")[:, :matches]
        found = pd.DataFrame(
            {
                "station": np.repeat(names, top.shape[1]),
                "alike_station": others[top].ravel(),
                "similarity": np.take_along_axis(similarity, top, axis=1).ravel(),
            }
        )
        # A tile may find nothing; Arrow takes an empty text column only as plain objects.
        return found[found["similarity"] >= 0].astype(object)

    rhythms = stored(rhythms, "station-rhythms")
    rows, columns = in_tiles(rhythms, rhythms, "station", tile_rows)
    found = rows.groupBy(*TILE).cogroup(columns.groupBy(*TILE)).applyInPandas(best, "station string, alike_station string, similarity double")
    order = Window.partitionBy("station").orderBy(F.desc("similarity"), "alike_station")
    return found.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= matches).drop("place")
