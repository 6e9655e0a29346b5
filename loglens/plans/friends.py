"""Friend-graph jobs over ``friend_lists`` adjacency lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loglens.operators import graph
from loglens.sources.tables import read_table, stored


def _edges(spark: SparkSession, base: str) -> DataFrame:
    return graph.parse_adjacency(read_table(spark, base, "friend_lists").select("line"))


def parse_friend_edges(spark: SparkSession, base: str) -> DataFrame:
    """One person-to-friend edge per listed friend, repeats kept."""
    return _edges(spark, base)


def invert_friends(spark: SparkSession, base: str) -> DataFrame:
    """For every listed friend, the sorted persons listing them."""
    return graph.invert_friends(_edges(spark, base))


def distinct_friend_edges(spark: SparkSession, base: str) -> DataFrame:
    """The distinct person-to-friend edges."""
    return _edges(spark, base).distinct()


def common_friends(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """For every person and each friend they list, the friends that both list; written as Parquet."""
    return stored(graph.common_friends(_edges(spark, base)), "common-friends", output)


def friend_suggestions(spark: SparkSession, base: str, n: int = 10, output: str | None = None) -> DataFrame:
    """For every person, up to ``n`` people they don't list but most of their friends do; written as Parquet."""
    return stored(graph.friend_suggestions(_edges(spark, base), n), "friend-suggestions", output)


def pagerank(spark: SparkSession, base: str, iterations: int = 20) -> DataFrame:
    """Unnormalised link rank of the friend graph after ``iterations`` rounds."""
    return graph.pagerank(_edges(spark, base), iterations)


# One row per listed friend: split at the first ':', friends at ',', empty names dropped.
FRIEND_EDGES_SQL = """
WITH lines AS (SELECT line FROM friend_lists WHERE strpos(line, ':') > 0),
edges AS (SELECT person, friend FROM (
  SELECT substr(line, 1, strpos(line, ':') - 1) AS person,
         unnest(string_split(substr(line, strpos(line, ':') + 1), ',')) AS friend FROM lines) WHERE friend <> '')
"""

PARSE_FRIEND_EDGES_SQL = FRIEND_EDGES_SQL + "SELECT person, friend FROM edges"

INVERT_FRIENDS_SQL = FRIEND_EDGES_SQL + """
SELECT friend, list(person ORDER BY person) AS persons, count(*) AS n FROM edges GROUP BY friend
"""

DISTINCT_FRIEND_EDGES_SQL = FRIEND_EDGES_SQL + "SELECT DISTINCT person, friend FROM edges"

COMMON_FRIENDS_SQL = FRIEND_EDGES_SQL + """
, l AS (SELECT DISTINCT person, friend FROM edges)
SELECT a.person, a.friend, list(b.friend ORDER BY b.friend) AS common, CAST(count(*) AS INTEGER) AS n
FROM l a JOIN l b ON b.person = a.person JOIN l c ON c.person = a.friend AND c.friend = b.friend
WHERE a.person <> a.friend AND b.friend <> a.person AND b.friend <> a.friend
GROUP BY a.person, a.friend
"""

FRIEND_SUGGESTIONS_SQL = FRIEND_EDGES_SQL + """
, l AS (SELECT DISTINCT person, friend FROM edges),
c AS (SELECT a.person, b.friend AS suggestion, count(*) AS common FROM l a JOIN l b ON b.person = a.friend
      WHERE b.friend <> a.person AND NOT EXISTS (SELECT 1 FROM l WHERE l.person = a.person AND l.friend = b.friend)
      GROUP BY 1, 2)
SELECT person, CAST(row_number() OVER (PARTITION BY person ORDER BY common DESC, suggestion) AS INTEGER) AS rank, suggestion, common
FROM c QUALIFY rank <= 10
"""

PAGERANK_SQL = FRIEND_EDGES_SQL.replace("WITH lines", "WITH RECURSIVE lines", 1) + """
, links AS (SELECT DISTINCT person AS src, friend AS dst FROM edges),
deg AS (SELECT src, count(*) AS out FROM links GROUP BY src),
w AS (SELECT l.src, l.dst, 1.0 / d.out AS share FROM links l JOIN deg d ON l.src = d.src),
pr(it, node, rank) AS (
  SELECT 0, src, CAST(1.0 AS DOUBLE) FROM deg
  UNION ALL
  SELECT pr.it + 1, w.dst, 0.15 + 0.85 * sum(pr.rank * w.share)
  FROM pr JOIN w ON pr.node = w.src WHERE pr.it < 20 GROUP BY pr.it + 1, w.dst
)
SELECT node, rank FROM pr WHERE it = 20
"""
