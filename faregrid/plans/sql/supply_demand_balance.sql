WITH rows AS (
    SELECT row_number() OVER () AS rid, target,
           list_filter(list_transform(string_split(item_family, '/'), lambda x: trim(x, ' ')), lambda x: x <> '') AS items
    FROM replen_demand WHERE item_family IS NOT NULL
),
named AS (
    SELECT DISTINCT rid, target, items[1] AS first_item, unnest(items) AS item_number FROM rows
)
SELECT n.item_number, count(*) AS demand_rows,
       CAST(coalesce(sum(target) FILTER (WHERE target > 0), 0) AS BIGINT) AS listed_target,
       CAST(coalesce(sum(target) FILTER (WHERE target > 0 AND first_item = n.item_number), 0) AS BIGINT) AS first_choice_target,
       any_value(s.supply_qty) AS supply_qty
FROM named n LEFT JOIN replen_supply s ON s.item_number = n.item_number
GROUP BY n.item_number
