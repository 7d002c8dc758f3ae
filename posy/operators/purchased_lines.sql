-- One row per purchased line: box bought, variety has a colour, line has a group.
WITH l AS (SELECT DISTINCT item_id, cart_box, variety, product_group FROM cart_box_item),
     b AS (SELECT DISTINCT box_id, customer, purchase, charge_date, variety AS box_kind FROM cart_box)
SELECT l.item_id, l.cart_box, b.purchase, b.customer, b.charge_date, b.box_kind, l.variety,
       l.product_group || ' ' || v.color AS label
FROM l
JOIN b ON l.cart_box = b.box_id
JOIN variety v ON l.variety = v.variety_id
WHERE b.purchase IS NOT NULL AND v.color IS NOT NULL AND l.product_group IS NOT NULL
