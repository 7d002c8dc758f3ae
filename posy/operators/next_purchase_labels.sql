-- Customers who bought a label and, on a later date, the next one.
WITH l AS (SELECT DISTINCT item_id, cart_box, variety, product_group FROM cart_box_item),
b AS (SELECT DISTINCT box_id, customer, purchase, charge_date FROM cart_box),
pl AS (
  SELECT DISTINCT b.customer, b.charge_date, l.product_group || ' ' || v.color AS label
  FROM l JOIN b ON l.cart_box = b.box_id JOIN variety v ON l.variety = v.variety_id
  WHERE b.purchase IS NOT NULL AND v.color IS NOT NULL AND l.product_group IS NOT NULL
    AND b.customer IS NOT NULL AND b.charge_date IS NOT NULL),
buyers AS (SELECT label, count(DISTINCT customer) AS n FROM pl GROUP BY label),
pairs AS (
  SELECT a.label, c.label AS next_label, count(DISTINCT a.customer) AS customers
  FROM pl a JOIN pl c ON a.customer = c.customer AND a.charge_date < c.charge_date
  GROUP BY a.label, c.label)
SELECT p.label, p.next_label, p.customers, p.customers / a.n::DOUBLE AS share,
       (p.customers / a.n::DOUBLE) / (c.n / (SELECT count(DISTINCT customer) FROM pl)::DOUBLE) AS lift
FROM pairs p JOIN buyers a ON p.label = a.label JOIN buyers c ON p.next_label = c.label
