-- Multi-hot vectors over the sorted product groups for customers with more than 3 of them.
WITH l AS (SELECT DISTINCT item_id, cart_box, variety, product_group FROM cart_box_item),
bx AS (SELECT DISTINCT box_id, customer, purchase, charge_date FROM cart_box),
rl AS (SELECT bx.customer, l.product_group, l.variety FROM l JOIN bx ON l.cart_box = bx.box_id
       WHERE bx.purchase IS NOT NULL AND bx.customer IS NOT NULL AND bx.charge_date > 20240101),
inc AS (SELECT DISTINCT customer, product_group AS product FROM rl WHERE product_group IS NOT NULL),
vocab AS (SELECT list_sort(list(DISTINCT product)) AS v FROM inc),
c AS (SELECT customer, list(product) AS ps FROM inc GROUP BY customer HAVING count(*) > 3)
SELECT customer, list_transform(vocab.v, lambda x: CASE WHEN list_contains(ps, x) THEN 1.0 ELSE 0.0 END)::DOUBLE[] AS features,
       len(ps)::INT AS n_products
FROM c, vocab
