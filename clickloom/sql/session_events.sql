-- Events that count towards a session, if it has a page view.
-- uses: visit_events, stages
SELECT * FROM visit_events
WHERE event_name IN ('session_start', 'first_visit') OR event_name IN (SELECT stage FROM stages)
