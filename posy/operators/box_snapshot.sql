-- Box state with the latest change (updated_at, then received_at) applied.
WITH b AS (SELECT DISTINCT * FROM cart_box),
     u AS (SELECT DISTINCT * FROM cart_box_update),
     w AS (SELECT * FROM u QUALIFY row_number() OVER (PARTITION BY box_id ORDER BY updated_at DESC, received_at DESC) = 1)
SELECT b.box_id, b.customer,
       CASE WHEN w.box_id IS NULL THEN b.purchase ELSE w.purchase END AS purchase,
       CASE WHEN w.box_id IS NULL THEN b.charge_date ELSE w.charge_date END AS charge_date,
       b.variety,
       CASE WHEN w.box_id IS NULL THEN b.total_items ELSE w.total_items END AS total_items,
       CASE WHEN w.box_id IS NULL THEN b.current_percentage ELSE w.current_percentage END AS current_percentage,
       b.created_at, w.updated_at AS last_change
FROM b LEFT JOIN w ON b.box_id = w.box_id
