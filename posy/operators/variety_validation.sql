-- Each variety's label, or why it has none, and whether it is a box product.
SELECT variety_id,
       product_group || ' ' || color AS label,
       CASE WHEN product_group IS NOT NULL AND color IS NOT NULL THEN 'ok'
            WHEN product_group IS NULL THEN 'no_group' ELSE 'no_color' END AS status,
       coalesce(product_group = 'box', false) AS is_box
FROM variety
