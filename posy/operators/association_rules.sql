-- Rules A -> [c] at support 0.1, confidence 0.6 over baskets of more than 6 labels.
WITH RECURSIVE pl AS (
  SELECT l.item_id, l.cart_box, b.purchase, b.customer, b.charge_date, b.box_kind, l.variety,
         l.product_group || ' ' || v.color AS label
  FROM (SELECT DISTINCT item_id, cart_box, variety, product_group FROM cart_box_item) l
  JOIN (SELECT DISTINCT box_id, customer, purchase, charge_date, variety AS box_kind FROM cart_box) b
    ON l.cart_box = b.box_id
  JOIN variety v ON l.variety = v.variety_id
  WHERE b.purchase IS NOT NULL AND v.color IS NOT NULL AND l.product_group IS NOT NULL),
b AS (SELECT purchase, list_sort(list(DISTINCT label)) AS items FROM pl GROUP BY purchase
      HAVING count(DISTINCT label) > 6),
n AS (SELECT count(*)::DOUBLE AS n, ceil(0.1 * count(*)::DOUBLE) AS mc FROM b),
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
  SELECT list_filter(u.items, lambda x: x <> u.c) AS antecedent, [u.c] AS consequent,
         u.freq / a.freq::DOUBLE AS confidence,
         (u.freq / a.freq::DOUBLE) / (s.freq / (SELECT n FROM n)) AS lift,
         u.freq / (SELECT n FROM n) AS support
  FROM u JOIN its a ON a.items = list_filter(u.items, lambda x: x <> u.c)
  JOIN its s ON s.items = [u.c]
  WHERE u.freq / a.freq::DOUBLE >= 0.6)
SELECT * FROM rules
