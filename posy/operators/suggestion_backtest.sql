-- Rules and seed carts from purchases up to 2025-01-01, compared with what each customer bought afterwards.
WITH RECURSIVE bl AS (
  SELECT l.item_id, b.purchase, b.customer, d.day, l.product_group || ' ' || v.color AS label
  FROM (SELECT DISTINCT item_id, cart_box, variety, product_group FROM cart_box_item) l
  JOIN (SELECT DISTINCT box_id, customer, purchase FROM cart_box) b ON l.cart_box = b.box_id
  JOIN (SELECT purchase, min(charge_date) AS day FROM cart_box GROUP BY purchase) d ON b.purchase = d.purchase
  LEFT JOIN variety v ON l.variety = v.variety_id
  WHERE d.day IS NOT NULL),
b AS (SELECT purchase, list_sort(list(DISTINCT label)) AS items FROM bl
      WHERE day <= 20250101 AND label IS NOT NULL GROUP BY purchase HAVING count(DISTINCT label) > 4),
n AS (SELECT count(*)::DOUBLE AS n, ceil(0.02 * count(*)::DOUBLE) AS mc FROM b),
bi AS (SELECT purchase, unnest(items) AS item FROM b),
f1 AS (SELECT item FROM bi GROUP BY item HAVING count(*) >= (SELECT mc FROM n)),
bf AS (SELECT bi.purchase, bi.item FROM bi JOIN f1 USING (item)),
r(purchase, itemset, last) AS (
  SELECT purchase, [item], item FROM bf
  UNION ALL
  SELECT purchase, itemset, last FROM (
    SELECT r.purchase, list_append(r.itemset, bf.item) AS itemset, bf.item AS last
    FROM r JOIN bf ON r.purchase = bf.purchase AND bf.item > r.last)
  QUALIFY count(*) OVER (PARTITION BY itemset) >= (SELECT mc FROM n)),
its AS (SELECT itemset AS items, count(*) AS freq FROM r GROUP BY itemset),
u AS (SELECT items, freq, unnest(items) AS c FROM its WHERE len(items) >= 2),
rules AS (
  SELECT a.items AS antecedent, u.c
  FROM u JOIN its a ON a.items = list_filter(u.items, lambda x: x <> u.c)
  WHERE u.freq / a.freq::DOUBLE >= 0.3),
first AS (
  SELECT customer, label, row_number() OVER (PARTITION BY customer ORDER BY item_id) AS rn
  FROM bl WHERE day <= 20250101 AND customer IS NOT NULL),
seeds AS (SELECT customer, list(DISTINCT label) FILTER (WHERE label IS NOT NULL) AS items
          FROM first WHERE rn <= 3 GROUP BY customer HAVING count(label) > 0),
s AS (SELECT DISTINCT customer, c AS label FROM seeds JOIN rules ON list_has_all(items, antecedent)
      WHERE NOT list_contains(items, c)),
later AS (SELECT DISTINCT bl.customer, bl.label, list_contains(items, bl.label) AS owned
          FROM bl JOIN seeds USING (customer) WHERE day > 20250101 AND label IS NOT NULL),
counts AS (
  SELECT customer,
         (SELECT count(*) FROM s WHERE s.customer = c.customer) AS suggested,
         (SELECT count(*) FROM later l WHERE l.customer = c.customer AND NOT owned) AS bought,
         (SELECT count(*) FROM s JOIN later l ON s.customer = l.customer AND s.label = l.label WHERE s.customer = c.customer) AS hits
  FROM (SELECT DISTINCT customer FROM later) c)
SELECT customer, suggested, bought, hits, hits / nullif(suggested, 0)::DOUBLE AS precision, hits / nullif(bought, 0)::DOUBLE AS recall
FROM counts
