-- Standardized special-box profile; zero or undefined deviations give 0.
WITH b AS (SELECT DISTINCT * FROM cart_box),
k AS (SELECT variety FROM b WHERE variety IS NOT NULL GROUP BY variety
      ORDER BY count(DISTINCT box_id) DESC, variety LIMIT 1),
prof AS (SELECT customer, avg(total_items) AS total_items, avg(current_percentage) AS current_percentage,
                count(*) AS count
         FROM b WHERE purchase IS NOT NULL AND customer IS NOT NULL AND variety = (SELECT variety FROM k)
         GROUP BY customer),
m AS (SELECT avg(current_percentage) AS cumean, stddev_samp(current_percentage) AS custd,
             avg(count) AS comean, stddev_samp(count) AS costd,
             avg(total_items) AS tmean, stddev_samp(total_items) AS tstd FROM prof),
z AS (SELECT customer,
        CASE WHEN current_percentage IS NULL THEN NULL WHEN custd IS NULL OR custd = 0 THEN 0.0
             ELSE (current_percentage - cumean) / custd END AS acurrent_percentage,
        CASE WHEN count IS NULL THEN NULL WHEN costd IS NULL OR costd = 0 THEN 0.0
             ELSE (count - comean) / costd END AS acount,
        CASE WHEN total_items IS NULL THEN NULL WHEN tstd IS NULL OR tstd = 0 THEN 0.0
             ELSE (total_items - tmean) / tstd END AS atotal_items
      FROM prof, m)
SELECT *, CASE WHEN acurrent_percentage IS NULL OR acount IS NULL OR atotal_items IS NULL THEN NULL
               ELSE [acurrent_percentage, acount, atotal_items] END AS features
FROM z
