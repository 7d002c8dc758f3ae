-- Undirected substitute pairs with the number of rows giving each and whether each end is known.
WITH p AS (
  SELECT least(variety, "replace") AS variety_a, greatest(variety, "replace") AS variety_b
  FROM replacement WHERE variety IS NOT NULL AND "replace" IS NOT NULL AND variety <> "replace")
SELECT variety_a, variety_b, count(*) AS records,
       variety_a IN (SELECT variety_id FROM variety) AS known_a,
       variety_b IN (SELECT variety_id FROM variety) AS known_b
FROM p GROUP BY variety_a, variety_b
