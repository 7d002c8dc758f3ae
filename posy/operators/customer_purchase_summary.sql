-- Per customer: boxes, bought boxes, purchases, charge span, stems, distinct labels.
WITH pl AS (
  SELECT l.item_id, l.cart_box, b.purchase, b.customer, b.charge_date, b.box_kind, l.variety,
         l.product_group || ' ' || v.color AS label
  FROM (SELECT DISTINCT item_id, cart_box, variety, product_group FROM cart_box_item) l
  JOIN (SELECT DISTINCT box_id, customer, purchase, charge_date, variety AS box_kind FROM cart_box) b
    ON l.cart_box = b.box_id
  JOIN variety v ON l.variety = v.variety_id
  WHERE b.purchase IS NOT NULL AND v.color IS NOT NULL AND l.product_group IS NOT NULL),
b AS (SELECT DISTINCT * FROM cart_box WHERE customer IS NOT NULL),
lab AS (SELECT customer, count(DISTINCT label) AS labels FROM pl WHERE customer IS NOT NULL GROUP BY customer)
SELECT b.customer, count(*) AS boxes, count(purchase) AS bought_boxes, count(DISTINCT purchase) AS purchases,
       min(CASE WHEN purchase IS NOT NULL THEN charge_date END) AS first_charge,
       max(CASE WHEN purchase IS NOT NULL THEN charge_date END) AS last_charge,
       sum(CASE WHEN purchase IS NOT NULL THEN total_items END)::BIGINT AS stems,
       coalesce(any_value(lab.labels), 0) AS labels
FROM b LEFT JOIN lab ON b.customer = lab.customer GROUP BY b.customer
