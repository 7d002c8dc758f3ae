-- Distinct (customer, product group) bought after 20240101.
WITH l AS (SELECT DISTINCT item_id, cart_box, variety, product_group FROM cart_box_item),
bx AS (SELECT DISTINCT box_id, customer, purchase, charge_date FROM cart_box),
rl AS (SELECT bx.customer, l.product_group, l.variety FROM l JOIN bx ON l.cart_box = bx.box_id
       WHERE bx.purchase IS NOT NULL AND bx.customer IS NOT NULL AND bx.charge_date > 20240101)
SELECT DISTINCT customer, product_group AS product FROM rl WHERE product_group IS NOT NULL
