-- Connected components of the substitute graph, labelled by their smallest key.
WITH RECURSIVE e AS (
  SELECT variety AS a, "replace" AS b FROM replacement
  WHERE variety IS NOT NULL AND "replace" IS NOT NULL AND variety <> "replace"
  UNION SELECT "replace", variety FROM replacement
  WHERE variety IS NOT NULL AND "replace" IS NOT NULL AND variety <> "replace"),
reach(node, other) AS (
  SELECT a, a FROM e
  UNION
  SELECT reach.node, e.b FROM reach JOIN e ON reach.other = e.a),
comp AS (SELECT node, min(other) AS group_id FROM reach GROUP BY node)
SELECT node AS variety_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size FROM comp
