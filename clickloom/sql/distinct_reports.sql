-- Each vitals report once, with the element and time to blame.
SELECT DISTINCT
    *,
    CASE
        WHEN attribution IS NULL THEN '(not set)'
        WHEN attribution.largest_shift_target <> '' THEN attribution.largest_shift_target
        WHEN attribution.element <> '' THEN attribution.element
        ELSE coalesce(attribution.event_target, '')
    END AS debug_target,
    coalesce(attribution.event_type, '') AS debug_event_type,
    coalesce(attribution.load_state, '') AS debug_timing,
    list_filter(
        [attribution.largest_shift_time, attribution.lcp_entry.start_time, attribution.event_time],
        lambda t: t <> 0 AND NOT isnan(t)
    )[1] AS event_time
FROM vitals_reports
