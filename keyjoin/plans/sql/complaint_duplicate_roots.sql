-- Smallest id of each complaint's duplicate group, by transitive closure over undirected edges.
WITH RECURSIVE e AS (
    SELECT unique_key AS a, duplicate_of AS b FROM complaints
    WHERE duplicate_of IS NOT NULL AND duplicate_of <> unique_key AND duplicate_of IN (SELECT unique_key FROM complaints)),
  u AS (SELECT a, b FROM e UNION SELECT b, a FROM e),
  r(node, reach) AS (
    SELECT unique_key, unique_key FROM complaints
    UNION
    SELECT r.node, u.b FROM r JOIN u ON u.a = r.reach),
  roots AS (SELECT node, min(reach) AS root_key FROM r GROUP BY node)
SELECT node AS unique_key, root_key, count(*) OVER (PARTITION BY root_key) AS group_size FROM roots
