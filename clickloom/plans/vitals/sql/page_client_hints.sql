SELECT
    load_id,
    page_type,
    if(exposed.effective_type <> '', exposed.effective_type, 'unknown') AS effective_connection_type,
    if(exposed.save_data, 'true', 'unknown') AS save_data,
    CASE WHEN inner_width <> 0 THEN inner_width WHEN client_width <> 0 THEN client_width ELSE body_width END AS width,
    CASE WHEN inner_height <> 0 THEN inner_height WHEN client_height <> 0 THEN client_height
        ELSE body_height END AS height
FROM (SELECT *, coalesce(nav_connection, moz_connection, webkit_connection) AS exposed FROM page_loads)
