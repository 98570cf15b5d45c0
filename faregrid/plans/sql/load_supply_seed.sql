SELECT item_number, CAST(item_pos AS BIGINT) AS item_pos, item_family, CAST(supply_qty AS BIGINT) AS supply_qty
FROM replen_supply
