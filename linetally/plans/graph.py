"""Friend-graph jobs over the ``friend_lines`` table of a data folder."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.operators import graph as g
from linetally.sources.tables import read_line_table
from linetally.sources.text import read_lines_multi, write_text

CELEBRITY = "1"


def adjacency_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    return g.adjacency(read_line_table(spark, data_dir, "friend_lines"))


def friend_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return g.friend_pairs(adjacency_lists(spark, data_dir))


def common_friends(spark: SparkSession, data_dir: str) -> DataFrame:
    return g.common_friends(adjacency_lists(spark, data_dir))


def common_friends_from_text(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Common friends over adjacency text files in several folders read as one.

    Lines are keyed by their file (from the file source's metadata) and a
    per-line id; only the key's uniqueness matters here.
    """
    lines = read_lines_multi(spark, paths).select(
        F.col("_metadata.file_path").alias("file"), F.monotonically_increasing_id().alias("offset"),
        F.col("value").alias("line"))
    return g.common_friends(g.adjacency(lines))


def write_common_friends(spark: SparkSession, paths: Sequence[str], out_dir: str) -> None:
    """``person_a<TAB>person_b<TAB>common`` lines for adjacency files under ``paths``."""
    write_text(common_friends_from_text(spark, paths), out_dir)


def mutual_friends(spark: SparkSession, data_dir: str) -> DataFrame:
    return g.mutual_friends(adjacency_lists(spark, data_dir))


def friend_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    return g.degrees(adjacency_lists(spark, data_dir))


def one_way_friendships(spark: SparkSession, data_dir: str) -> DataFrame:
    return g.one_way(g.edges(adjacency_lists(spark, data_dir)))


def triangle_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return g.triangles(adjacency_lists(spark, data_dir))


def friend_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return g.components(adjacency_lists(spark, data_dir))


def celebrity_distance(spark: SparkSession, data_dir: str, source: str = CELEBRITY) -> DataFrame:
    return g.hops_from(adjacency_lists(spark, data_dir), source)


def friend_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return g.pagerank(adjacency_lists(spark, data_dir))


def friend_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    return g.recommendations(adjacency_lists(spark, data_dir))


# Reference SQL (DuckDB dialect), brute force over friend_lines: pairs by
# self-joins of the exploded lists, components and distances by recursion.
ADJACENCY_SQL = r"""
tk AS (
  SELECT file, "offset",
         string_split_regex(regexp_replace(line, '^[ \t\r\n\f]+|[ \t\r\n\f]+$', '', 'g'), '[ \t\r\n\f]+') AS t
  FROM friend_lines),
adj AS (SELECT file, "offset", t[1] AS owner, list_sort(list_distinct(t[2:])) AS friends FROM tk WHERE t[1] <> ''),
fr AS (SELECT file, "offset", owner, unnest(friends) AS f FROM adj),
e AS (SELECT DISTINCT owner, f AS friend FROM fr WHERE owner <> f),
nodes AS (SELECT owner AS person FROM adj UNION SELECT f FROM fr),
und AS (SELECT DISTINCT owner AS node, f AS nbr FROM fr WHERE owner <> f
        UNION SELECT DISTINCT f, owner FROM fr WHERE owner <> f),
m AS (SELECT e1.owner AS x, e1.friend AS y FROM e e1 JOIN e e2 ON e1.owner = e2.friend AND e1.friend = e2.owner)
"""

ADJACENCY_LISTS_SQL = "WITH " + ADJACENCY_SQL + "SELECT file, \"offset\", owner, friends FROM adj"

FRIEND_PAIRS_SQL = "WITH " + ADJACENCY_SQL + """
SELECT a.file, a."offset", a.f AS person_a, b.f AS person_b, a.owner FROM fr a
JOIN fr b ON a.file = b.file AND a."offset" = b."offset" AND a.f < b.f"""

COMMON_FRIENDS_SQL = "WITH " + ADJACENCY_SQL + """
SELECT a.f AS person_a, b.f AS person_b, string_agg(a.owner, ':' ORDER BY a.owner) AS common FROM fr a
JOIN fr b ON a.file = b.file AND a."offset" = b."offset" AND a.f < b.f GROUP BY 1, 2"""

MUTUAL_FRIENDS_SQL = "WITH " + ADJACENCY_SQL + """
SELECT m1.y AS person_a, m2.y AS person_b, string_agg(m1.x, ':' ORDER BY m1.x) AS common
FROM m m1 JOIN m m2 ON m1.x = m2.x AND m1.y < m2.y GROUP BY 1, 2"""

FRIEND_DEGREES_SQL = "WITH " + ADJACENCY_SQL + """
SELECT person,
       (SELECT count(*) FROM e WHERE e.owner = person) AS listed,
       (SELECT count(*) FROM e WHERE e.friend = person) AS listed_by,
       (SELECT count(*) FROM m WHERE m.x = person) AS mutual
FROM nodes"""

ONE_WAY_FRIENDSHIPS_SQL = "WITH " + ADJACENCY_SQL + """
SELECT owner, friend FROM e WHERE NOT EXISTS (SELECT 1 FROM e r WHERE r.owner = e.friend AND r.friend = e.owner)"""

TRIANGLE_COUNTS_SQL = "WITH " + ADJACENCY_SQL + """
, tri AS (SELECT a.x AS p, a.y AS q, b.y AS r FROM m a JOIN m b ON a.y = b.x AND a.x < a.y AND b.x < b.y
          JOIN m c ON c.x = a.x AND c.y = b.y)
SELECT person, count(t.p) AS triangles
FROM (SELECT DISTINCT x AS person FROM m) s
LEFT JOIN (SELECT p, q, r FROM tri) t ON s.person IN (t.p, t.q, t.r) GROUP BY person"""

FRIEND_COMPONENTS_SQL = "WITH RECURSIVE " + ADJACENCY_SQL + """
, reach(person, other) AS (SELECT person, person FROM nodes
                           UNION SELECT r.person, u.nbr FROM reach r JOIN und u ON r.other = u.node)
SELECT person, min(other) AS component FROM reach GROUP BY person"""

CELEBRITY_DISTANCE_SQL = "WITH RECURSIVE " + ADJACENCY_SQL + """
, bfs(person, hops) AS (SELECT person, 0 FROM nodes WHERE person = '1'
                        UNION SELECT u.nbr, b.hops + 1 FROM bfs b JOIN und u ON b.person = u.node WHERE b.hops < 60)
SELECT person, CAST(min(hops) AS INTEGER) AS hops FROM bfs GROUP BY person"""

FRIEND_RECOMMENDATIONS_SQL = "WITH " + ADJACENCY_SQL + """
, cand AS (SELECT e1.owner AS person, e2.friend AS suggestion, count(*) AS score
           FROM e e1 JOIN e e2 ON e1.friend = e2.owner WHERE e2.friend <> e1.owner GROUP BY 1, 2),
fresh AS (SELECT c.* FROM cand c ANTI JOIN e ON e.owner = c.person AND e.friend = c.suggestion),
ranked AS (SELECT *, row_number() OVER (PARTITION BY person ORDER BY score DESC, suggestion COLLATE "binary") AS pos
           FROM fresh)
SELECT person, CAST(pos AS INTEGER) AS pos, suggestion, score FROM ranked WHERE pos <= 5"""
