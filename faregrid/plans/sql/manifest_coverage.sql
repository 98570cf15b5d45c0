SELECT table_name, file_format, string_split(url, '/')[-1] AS file_name, count(*) AS links,
       count(DISTINCT page_id) AS pages
FROM ({discover_trip_links}) GROUP BY 1, 2, 3
