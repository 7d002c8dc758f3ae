-- Seed cart: distinct labels of each customer's first three bought lines by item_id.
WITH l0 AS (SELECT DISTINCT item_id, cart_box, variety, product_group FROM cart_box_item),
b0 AS (SELECT DISTINCT box_id, customer, purchase FROM cart_box),
x0 AS (SELECT l0.*, b0.customer,
              row_number() OVER (PARTITION BY b0.customer ORDER BY l0.item_id) AS rn
       FROM l0 JOIN b0 ON l0.cart_box = b0.box_id
       WHERE b0.purchase IS NOT NULL AND b0.customer IS NOT NULL),
y0 AS (SELECT x0.customer, x0.product_group || ' ' || v.color AS label
       FROM x0 LEFT JOIN variety v ON x0.variety = v.variety_id WHERE rn <= 3),
seeds AS (SELECT customer, list_sort(list(DISTINCT label) FILTER (WHERE label IS NOT NULL)) AS items
          FROM y0 GROUP BY customer HAVING count(label) > 0)
SELECT * FROM seeds
