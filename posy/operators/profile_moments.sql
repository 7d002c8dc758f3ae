-- Mean and sample deviation over customers of the special-box profile.
WITH b AS (SELECT DISTINCT * FROM cart_box),
k AS (SELECT variety FROM b WHERE variety IS NOT NULL GROUP BY variety
      ORDER BY count(DISTINCT box_id) DESC, variety LIMIT 1),
prof AS (SELECT customer, avg(total_items) AS total_items, avg(current_percentage) AS current_percentage,
                count(*) AS count
         FROM b WHERE purchase IS NOT NULL AND customer IS NOT NULL AND variety = (SELECT variety FROM k)
         GROUP BY customer),
m AS (SELECT avg(current_percentage) AS cumean, stddev_samp(current_percentage) AS custd,
             avg(count) AS comean, stddev_samp(count) AS costd,
             avg(total_items) AS tmean, stddev_samp(total_items) AS tstd FROM prof)
SELECT * FROM m
