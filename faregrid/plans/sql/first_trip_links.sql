SELECT * FROM ({discover_trip_links}) ORDER BY page_id, link_pos LIMIT 1
