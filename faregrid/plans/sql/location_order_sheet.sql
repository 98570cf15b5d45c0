SELECT loc_id, item_number, CAST(sum(order_qty) AS BIGINT) AS order_qty, count(*) AS order_lines
FROM ({cascade_allocation}) GROUP BY 1, 2
