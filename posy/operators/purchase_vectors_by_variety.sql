-- Positions of ones in the wide vectors over group and variety pairs, more than 3 products.
WITH l AS (SELECT DISTINCT item_id, cart_box, variety, product_group FROM cart_box_item),
bx AS (SELECT DISTINCT box_id, customer, purchase, charge_date FROM cart_box),
rl AS (SELECT bx.customer, l.product_group, l.variety FROM l JOIN bx ON l.cart_box = bx.box_id
       WHERE bx.purchase IS NOT NULL AND bx.customer IS NOT NULL AND bx.charge_date > 20240101),
inc AS (SELECT DISTINCT customer, product_group || ' ' || variety AS product FROM rl
        WHERE product_group IS NOT NULL AND variety IS NOT NULL),
vocab AS (SELECT list_sort(list(DISTINCT product)) AS v FROM inc),
c AS (SELECT customer, list(product) AS ps FROM inc GROUP BY customer HAVING count(*) > 3)
SELECT customer, list_filter(range(len(vocab.v)), lambda i: list_contains(ps, vocab.v[i + 1]))::INT[] AS positions,
       len(vocab.v)::INT AS size
FROM c, vocab
