WITH demand AS (
    SELECT loc_id, item_family, target,
           row_number() OVER (ORDER BY loc_id, item_family, target) AS demand_id
    FROM replen_demand WHERE item_family IS NOT NULL AND target IS NOT NULL
),
pieces AS (
    SELECT d.*, trim(p.piece, ' ') AS item_number, p.ord
    FROM demand d, unnest(string_split(d.item_family, '/')) WITH ORDINALITY AS p(piece, ord)
),
kept AS (
    SELECT *, row_number() OVER (PARTITION BY demand_id ORDER BY ord) AS k
    FROM pieces WHERE item_number <> ''
),
items AS (
    SELECT k1.*, count(*) OVER (PARTITION BY demand_id) AS n_items
    FROM kept k1 WHERE k <= 5
),
ranked AS (
    SELECT i.*, n_items - k + 1 AS priority, coalesce(s.supply_qty, 0) AS stock,
           sum(target) OVER (PARTITION BY i.item_number ORDER BY loc_id, item_family, target, demand_id
                             RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative
    FROM items i LEFT JOIN (SELECT item_number, supply_qty FROM replen_supply) s ON i.item_number = s.item_number
),
scored AS (
    SELECT *, least(target, greatest(0, stock - (cumulative - target))) AS potential FROM ranked
),
covered AS (
    SELECT *, coalesce(sum(potential) OVER (PARTITION BY demand_id ORDER BY priority
                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS covered FROM scored
),
orders AS (
    SELECT *, CAST(CASE WHEN priority = n_items THEN greatest(0, target - covered)
                        ELSE greatest(0, least(potential, target - covered)) END AS BIGINT) AS order_qty
    FROM covered
)
SELECT loc_id, item_number, item_family, order_qty FROM orders WHERE order_qty > 0
ORDER BY loc_id, item_family, target, demand_id, priority
