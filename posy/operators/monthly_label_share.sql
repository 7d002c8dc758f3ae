-- Per charge month and label: baskets holding it and their share of the month's baskets.
WITH pl AS (
  SELECT b.purchase, b.charge_date, l.product_group || ' ' || v.color AS label
  FROM (SELECT DISTINCT item_id, cart_box, variety, product_group FROM cart_box_item) l
  JOIN (SELECT DISTINCT box_id, purchase, charge_date FROM cart_box) b ON l.cart_box = b.box_id
  JOIN variety v ON l.variety = v.variety_id
  WHERE b.purchase IS NOT NULL AND v.color IS NOT NULL AND l.product_group IS NOT NULL
    AND b.charge_date IS NOT NULL),
d AS (SELECT charge_date // 100 AS month, purchase, label FROM pl),
m AS (SELECT month, count(DISTINCT purchase) AS n FROM d GROUP BY month)
SELECT d.month, d.label, count(DISTINCT d.purchase) AS baskets, count(DISTINCT d.purchase) / any_value(m.n)::DOUBLE AS share
FROM d JOIN m USING (month) GROUP BY d.month, d.label
