WITH fam AS (
    SELECT item_family, count(*) AS demand_rows FROM replen_demand WHERE item_family IS NOT NULL GROUP BY 1
),
pieces AS (
    SELECT f.item_family, p.piece, p.ord, trim(p.piece, ' ') AS t
    FROM fam f, unnest(string_split(f.item_family, '/')) WITH ORDINALITY AS p(piece, ord)
),
counts AS (
    SELECT item_family,
           CAST(count(*) FILTER (WHERE t = '') AS INTEGER) AS empty_tokens,
           CAST(count(*) FILTER (WHERE t <> '' AND piece <> t) AS INTEGER) AS padded_tokens,
           CAST(count(*) FILTER (WHERE t <> '') - count(DISTINCT t) FILTER (WHERE t <> '') AS INTEGER) AS repeated_tokens,
           CAST(greatest(0, count(*) FILTER (WHERE t <> '') - 5) AS INTEGER) AS tokens_beyond_five,
           CAST(count(DISTINCT t) FILTER (WHERE t <> '' AND t NOT IN (SELECT item_number FROM replen_supply)) AS INTEGER)
               AS missing_supply_items
    FROM pieces GROUP BY 1
)
SELECT f.item_family, f.demand_rows, c.empty_tokens, c.padded_tokens, c.repeated_tokens, c.tokens_beyond_five,
       c.missing_supply_items
FROM fam f JOIN counts c USING (item_family)
WHERE c.empty_tokens + c.padded_tokens + c.repeated_tokens + c.tokens_beyond_five + c.missing_supply_items > 0
