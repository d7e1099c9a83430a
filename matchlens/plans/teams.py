"""The professional team graph: vertices, defeat edges, head-to-head, rank, groups.

Team names are kept exactly as stored (case, spaces and scripts are not
normalized), so spelling variants are different teams.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlens.functions.columns import is_professional
from matchlens.operators.graph import connected_components, pagerank
from matchlens.plans.common import DEDUP_MATCHES_SQL, match_rows
from matchlens.session import workspace
from matchlens.sources.sinks import publish_table
from matchlens.sources.tables import read_table


def _named_pro_matches(matches: DataFrame) -> DataFrame:
    return match_rows(
        matches,
        ["leagueid", "radiant_name", "dire_name", "radiant_win"],
        where=is_professional() & F.col("radiant_name").isNotNull() & F.col("dire_name").isNotNull(),
    )


def team_edges(matches: DataFrame) -> DataFrame:
    """One winner-to-loser edge per professional match with both names known.

    A null result counts as a Dire win.
    """
    rows = _named_pro_matches(matches)
    radiant_won = F.coalesce(F.col("radiant_win"), F.lit(False))
    return rows.select(
        "match_id",
        F.when(radiant_won, F.col("radiant_name")).otherwise(F.col("dire_name")).alias("winner"),
        F.when(radiant_won, F.col("dire_name")).otherwise(F.col("radiant_name")).alias("loser"),
    )


TEAM_GRAPH_EXPORT_SQL = f"""
WITH {DEDUP_MATCHES_SQL}
SELECT match_id, CASE WHEN coalesce(radiant_win, false) THEN radiant_name ELSE dire_name END AS winner,
       CASE WHEN coalesce(radiant_win, false) THEN dire_name ELSE radiant_name END AS loser
FROM m WHERE coalesce(leagueid <> 0, false) AND radiant_name IS NOT NULL AND dire_name IS NOT NULL
"""


def team_vertices(matches: DataFrame) -> DataFrame:
    """Distinct team names of those matches, with the matches each played."""
    rows = _named_pro_matches(matches)
    teams = rows.select(
        "match_id", F.explode(F.array_distinct(F.array("radiant_name", "dire_name"))).alias("team")
    )
    return teams.groupBy("team").agg(F.count(F.lit(1)).alias("n_matches"))


TEAM_VERTICES_SQL = f"""
WITH {DEDUP_MATCHES_SQL},
  t AS (SELECT match_id, unnest(list_distinct([radiant_name, dire_name])) AS team FROM m
        WHERE coalesce(leagueid <> 0, false) AND radiant_name IS NOT NULL AND dire_name IS NOT NULL)
SELECT team, count(*) AS n_matches FROM t GROUP BY team
"""


def run_team_vertices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return team_vertices(read_table(spark, tables_dir, "match_results"))


def run_team_graph_export(spark: SparkSession, tables_dir: str, graph_dir: str | None = None) -> DataFrame:
    """Publish the vertex and edge tables as new versions (replacing the stored graph)."""
    matches = read_table(spark, tables_dir, "match_results")
    target = graph_dir or workspace(spark, "tables", "team_graph")
    publish_table(team_vertices(matches), f"{target}/vertices")
    path = publish_table(team_edges(matches), f"{target}/edges")
    return spark.read.parquet(path)


def team_head_to_head(edges: DataFrame) -> DataFrame:
    """Per unordered pair of teams that met: meetings and each side's wins."""
    met = edges.where(F.col("winner") != F.col("loser")).select(
        F.least("winner", "loser").alias("team_a"),
        F.greatest("winner", "loser").alias("team_b"),
        "winner",
    )
    return met.groupBy("team_a", "team_b").agg(
        F.count(F.lit(1)).alias("n_matches"),
        F.count_if(F.col("winner") == F.col("team_a")).alias("a_wins"),
        F.count_if(F.col("winner") == F.col("team_b")).alias("b_wins"),
    )


TEAM_HEAD_TO_HEAD_SQL = f"""
WITH e AS ({TEAM_GRAPH_EXPORT_SQL})
SELECT least(winner, loser) AS team_a, greatest(winner, loser) AS team_b, count(*) AS n_matches,
       count(*) FILTER (WHERE winner = least(winner, loser)) AS a_wins,
       count(*) FILTER (WHERE winner = greatest(winner, loser)) AS b_wins
FROM e WHERE winner <> loser GROUP BY ALL
"""


def run_team_head_to_head(spark: SparkSession, tables_dir: str) -> DataFrame:
    return team_head_to_head(team_edges(read_table(spark, tables_dir, "match_results")))


def team_rank(vertices: DataFrame, edges: DataFrame, damping: float = 0.85) -> DataFrame:
    """PageRank of teams over loser-to-winner edges (a defeat passes credit to the winner)."""
    scores = pagerank(
        vertices.select(F.col("team").alias("id")),
        edges.select(F.col("loser").alias("src"), F.col("winner").alias("dst")),
        damping,
    )
    return scores.select(F.col("id").alias("team"), "score")


def run_team_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    matches = read_table(spark, tables_dir, "match_results")
    return team_rank(team_vertices(matches), team_edges(matches))


def team_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Connected groups of teams; each named by its smallest team name."""
    labels = connected_components(
        vertices.select(F.col("team").alias("id")),
        edges.select(F.col("winner").alias("a"), F.col("loser").alias("b")),
    )
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component").select(F.col("id").alias("team"), "component", "component_size")


def run_team_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    matches = read_table(spark, tables_dir, "match_results")
    return team_components(team_vertices(matches), team_edges(matches))
