-- Per catalogue label: number of varieties bearing it and their sorted keys.
SELECT product_group || ' ' || color AS label, count(variety_id) AS varieties,
       list_sort(list(variety_id)) AS variety_ids
FROM variety WHERE product_group IS NOT NULL AND color IS NOT NULL
GROUP BY 1
