-- Buyer profile for every box kind.
WITH b AS (SELECT DISTINCT * FROM cart_box)
SELECT variety AS box_kind, customer, avg(total_items) AS total_items,
       avg(current_percentage) AS current_percentage, count(*) AS count
FROM b WHERE purchase IS NOT NULL AND customer IS NOT NULL AND variety IS NOT NULL
GROUP BY variety, customer
