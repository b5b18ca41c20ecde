"""Station-network jobs: name/id components, PageRank and ride communities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridewash.operators import graph, hidden_demand, reach, rhythms
from ridewash.plans.cleaning import cleaned
from ridewash.sources.tables import scan_trips


def name_id_edges(trips: DataFrame) -> DataFrame:
    """Distinct (raw name, station id) pairs recorded together at either end of a trip."""
    pairs = trips.select(
        F.inline(
            F.array(
                F.struct(F.col("start_station_name").alias("name"), F.col("start_station_id").alias("id")),
                F.struct(F.col("end_station_name").alias("name"), F.col("end_station_id").alias("id")),
            )
        )
    )
    return pairs.filter(F.col("name").isNotNull() & F.col("id").isNotNull()).distinct()


def station_name_components(spark: SparkSession, table_dir: str) -> DataFrame:
    """Raw names and station ids linked through shared trips, grouped into components."""
    comps = graph.connected_components(name_id_edges(scan_trips(spark, table_dir)), "name", "id")
    return comps.select(
        F.when(F.col("side") == "left", F.lit("name")).otherwise(F.lit("id")).alias("node_kind"),
        "node",
        "component",
        "component_size",
    )


def route_weights(df: DataFrame) -> DataFrame:
    """Rides per (start, end) cleaned station pair."""
    return df.groupBy(
        F.col("start_station_name_3").alias("src"), F.col("end_station_name_3").alias("dst")
    ).agg(F.count(F.lit(1)).alias("weight"))


def stations_within_30_minutes(spark: SparkSession, table_dir: str) -> DataFrame:
    """The stations that one ride, or several in a row, reach from each station within 30 minutes."""
    return reach.reachable_within(reach.ride_times(cleaned(spark, table_dir)), minutes=30)


def stations_with_alike_rhythms(spark: SparkSession, table_dir: str) -> DataFrame:
    """For each station, the ten stations used most alike over the day and week."""
    return rhythms.most_alike(rhythms.station_rhythms(cleaned(spark, table_dir)))


def unridden_route_demand(spark: SparkSession, table_dir: str) -> DataFrame:
    """The monthly rides to expect on routes that nobody has ridden yet."""
    return hidden_demand.expected_rides(hidden_demand.monthly_routes(cleaned(spark, table_dir)))


def station_pagerank(spark: SparkSession, table_dir: str) -> DataFrame:
    """PageRank of cleaned stations in the ride network (damping 0.85)."""
    ranks = graph.pagerank(route_weights(cleaned(spark, table_dir)))
    return ranks.select(F.col("node").alias("station"), "score")


def station_communities(spark: SparkSession, table_dir: str) -> DataFrame:
    """Communities of stations that exchange many rides (weighted label propagation).

    Output: station, community (a member station's name that labels the
    community) and community_size.
    """
    labels = graph.label_propagation(route_weights(cleaned(spark, table_dir)), "src", "dst", "weight")
    sizes = labels.groupBy("community").agg(F.count(F.lit(1)).alias("community_size"))
    return labels.join(sizes, "community").select(F.col("node").alias("station"), "community", "community_size")


STATION_NAME_COMPONENTS_SQL = """WITH RECURSIVE e AS (
  SELECT DISTINCT name, id FROM (
    SELECT start_station_name AS name, start_station_id AS id FROM trips
    UNION ALL SELECT end_station_name, end_station_id FROM trips)
  WHERE name IS NOT NULL AND id IS NOT NULL),
reach(id, other) AS (
  SELECT id, id FROM e
  UNION
  SELECT r.id, e2.id FROM reach r JOIN e e1 ON e1.id = r.other JOIN e e2 ON e2.name = e1.name),
comp AS (SELECT id, min(other) AS component FROM reach GROUP BY id),
nodes AS (
  SELECT DISTINCT 'id' AS node_kind, id AS node, component FROM comp
  UNION SELECT DISTINCT 'name', e.name, c.component FROM e JOIN comp c USING (id))
SELECT node_kind, node, component, count(*) OVER (PARTITION BY component) AS component_size FROM nodes"""
