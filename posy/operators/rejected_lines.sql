-- Lines that are not purchased lines (lines of existing unbought boxes excepted), first failing reason.
WITH l AS (SELECT DISTINCT item_id, cart_box, variety, product_group FROM cart_box_item),
     b AS (SELECT DISTINCT box_id, purchase FROM cart_box),
     c AS (
       SELECT l.item_id, l.cart_box, l.variety,
              CASE WHEN b.box_id IS NULL THEN 'no_box'
                   WHEN b.purchase IS NULL THEN 'unbought'
                   WHEN v.variety_id IS NULL THEN 'no_variety'
                   WHEN v.color IS NULL THEN 'no_color'
                   WHEN l.product_group IS NULL THEN 'no_group' END AS reason
       FROM l LEFT JOIN b ON l.cart_box = b.box_id LEFT JOIN variety v ON l.variety = v.variety_id)
SELECT item_id, cart_box, variety, reason FROM c WHERE reason IS NOT NULL AND reason <> 'unbought'
