WITH lists AS (
    SELECT event_name, event_timestamp, user_pseudo_id, 'event' AS scope, event_params AS entries FROM export_events
    UNION ALL
    SELECT event_name, event_timestamp, user_pseudo_id, 'user', user_properties FROM export_events
)
SELECT
    event_name, event_timestamp, user_pseudo_id, scope, i::INT AS entry_no, entry.key AS param_key,
    entry.value.string_value, entry.value.int_value, entry.value.double_value,
    len(list_filter(entries[:i], lambda e: e.key IS NOT DISTINCT FROM entry.key)) = 1 AS is_first
FROM (SELECT *, unnest(entries) AS entry, generate_subscripts(entries, 1) AS i FROM lists)
