SELECT CAST(loc_id AS BIGINT) AS loc_id, item_family, CAST(target AS BIGINT) AS target,
       CAST(family_subtotal AS BIGINT) AS family_subtotal
FROM replen_demand
