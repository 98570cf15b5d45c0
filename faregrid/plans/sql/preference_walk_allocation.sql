WITH RECURSIVE demand AS (
    SELECT loc_id, item_family, target, row_number() OVER () AS demand_id
    FROM replen_demand WHERE item_family IS NOT NULL
),
levels AS (
    SELECT d.demand_id, lv.level,
           list_filter(string_split(d.item_family, '/'), lambda x: x <> '')[lv.level] AS item_number
    FROM demand d, range(1, length(d.item_family) - length(replace(d.item_family, '/', '')) + 2) lv(level)
),
walk AS (
    SELECT d.demand_id, CAST(1 AS BIGINT) AS level, l.item_number, d.target AS remaining,
           CASE WHEN d.target IS NULL THEN NULL ELSE CAST(0 AS BIGINT) END AS assigned
    FROM demand d JOIN levels l ON l.demand_id = d.demand_id AND l.level = 1
    UNION ALL
    SELECT w.demand_id, l.level, l.item_number,
           w.remaining - CASE WHEN w.remaining IS NULL OR s.supply_qty IS NULL THEN NULL ELSE least(w.remaining, s.supply_qty) END,
           CASE WHEN w.remaining IS NULL OR s.supply_qty IS NULL THEN NULL ELSE least(w.remaining, s.supply_qty) END
    FROM walk w
    JOIN levels l ON l.demand_id = w.demand_id AND l.level = w.level + 1
    LEFT JOIN replen_supply s ON s.item_number = l.item_number
)
SELECT d.loc_id, d.item_family, w.item_number, CAST(sum(w.assigned) AS BIGINT) AS assigned_quantity,
       d.target AS requested_quantity,
       CAST(CASE WHEN sum(w.assigned) < d.target THEN d.target - sum(w.assigned) ELSE 0 END AS BIGINT) AS ordered_quantity
FROM walk w JOIN demand d USING (demand_id)
GROUP BY d.loc_id, d.item_family, w.item_number, d.target
