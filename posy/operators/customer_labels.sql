-- Per customer: sorted distinct labels, their number, distinct purchases.
WITH pl AS (
  SELECT l.item_id, l.cart_box, b.purchase, b.customer, b.charge_date, b.box_kind, l.variety,
         l.product_group || ' ' || v.color AS label
  FROM (SELECT DISTINCT item_id, cart_box, variety, product_group FROM cart_box_item) l
  JOIN (SELECT DISTINCT box_id, customer, purchase, charge_date, variety AS box_kind FROM cart_box) b
    ON l.cart_box = b.box_id
  JOIN variety v ON l.variety = v.variety_id
  WHERE b.purchase IS NOT NULL AND v.color IS NOT NULL AND l.product_group IS NOT NULL)
SELECT customer, list_sort(list(DISTINCT label)) AS labels, count(DISTINCT label)::INT AS n_labels,
       count(DISTINCT purchase) AS purchases
FROM pl WHERE customer IS NOT NULL GROUP BY customer
