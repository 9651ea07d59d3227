-- Each fetch and finished XHR once.
SELECT DISTINCT
    *,
    coalesce((transport = 'fetch' AND rejected) OR (transport = 'xhr' AND status = 0), false) AS unanswered,
    unanswered OR coalesce(status >= 400, false) AS failed
FROM browser_calls
WHERE transport = 'fetch' OR (transport = 'xhr' AND ready_state = 4)
