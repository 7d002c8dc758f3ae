-- Per customer: days from the last bought box to the latest charge date, bought boxes, stems.
WITH b AS (SELECT DISTINCT * FROM cart_box WHERE purchase IS NOT NULL AND customer IS NOT NULL AND charge_date IS NOT NULL),
d AS (SELECT customer, total_items, strptime(charge_date::VARCHAR, '%Y%m%d')::DATE AS day FROM b)
SELECT customer, (SELECT max(day) FROM d) - max(day) AS recency_days, count(*) AS bought_boxes,
       sum(total_items)::BIGINT AS stems
FROM d GROUP BY customer
