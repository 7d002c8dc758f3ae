-- Label pairs in at least 2 baskets with support and lift.
WITH pl AS (
  SELECT l.item_id, l.cart_box, b.purchase, b.customer, b.charge_date, b.box_kind, l.variety,
         l.product_group || ' ' || v.color AS label
  FROM (SELECT DISTINCT item_id, cart_box, variety, product_group FROM cart_box_item) l
  JOIN (SELECT DISTINCT box_id, customer, purchase, charge_date, variety AS box_kind FROM cart_box) b
    ON l.cart_box = b.box_id
  JOIN variety v ON l.variety = v.variety_id
  WHERE b.purchase IS NOT NULL AND v.color IS NOT NULL AND l.product_group IS NOT NULL),
bl AS (SELECT DISTINCT purchase, label FROM pl),
n AS (SELECT count(DISTINCT purchase)::DOUBLE AS n FROM bl),
f AS (SELECT label, count(*) AS freq FROM bl GROUP BY label),
pr AS (SELECT a.label AS label_a, b.label AS label_b, count(*) AS baskets
       FROM bl a JOIN bl b ON a.purchase = b.purchase AND a.label < b.label
       GROUP BY 1, 2 HAVING count(*) >= 2)
SELECT label_a, label_b, baskets, baskets / n.n AS support,
       baskets * n.n / (fa.freq * fb.freq) AS lift
FROM pr, n, f fa, f fb WHERE fa.label = label_a AND fb.label = label_b
