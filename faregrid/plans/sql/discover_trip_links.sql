WITH visible AS (
    SELECT page_id,
           regexp_replace(regexp_replace(regexp_replace(html,
               '(?s)<!--.*?(-->|$)', '', 'g'),
               '(?is)<script\b[^>]*>.*?(</script\s*>|$)', '', 'g'),
               '(?is)<style\b[^>]*>.*?(</style\s*>|$)', '', 'g') AS html
    FROM trip_pages WHERE html IS NOT NULL
),
hrefs AS (
    SELECT page_id,
           regexp_extract_all(html, '(?i)<a[\s/](?:[^>]*?[\s/])?href\s*=\s*("[^"]*"|''[^'']*''|[^\s"''>]+)', 1) AS vals
    FROM visible
),
links AS (
    SELECT page_id, v.val, v.ord FROM hrefs, unnest(vals) WITH ORDINALITY AS v(val, ord)
),
decoded AS (
    SELECT page_id, ord,
           replace(replace(replace(replace(replace(
               CASE WHEN length(val) >= 2 AND ((val[1] = '"' AND val[-1] = '"') OR (val[1] = '''' AND val[-1] = ''''))
                    THEN val[2:-2] ELSE val END,
               '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''), '&amp;', '&') AS href
    FROM links
),
kept AS (
    SELECT page_id, rtrim(href, ' ') AS url, row_number() OVER (PARTITION BY page_id ORDER BY ord) AS link_pos
    FROM decoded
    WHERE contains(href, '2024') AND contains(href, 'tripdata') AND starts_with(href, 'http')
)
SELECT CAST(page_id AS BIGINT) AS page_id, CAST(link_pos AS INTEGER) AS link_pos, url,
       'raw_' || array_to_string(string_split(string_split(url, '/')[-1], '_')[1:2], '_') AS table_name,
       CASE WHEN ends_with(url, '.parquet') THEN 'parquet' WHEN ends_with(url, '.csv.gz') THEN 'csv_gzip' ELSE 'csv' END
           AS file_format
FROM kept
