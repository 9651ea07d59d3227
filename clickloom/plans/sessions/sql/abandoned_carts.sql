-- uses: sessions
SELECT
    user_pseudo_id,
    ga_session_id,
    ended AS ended_at,
    cart_adds,
    (SELECT arg_max(stage, stage_no) FROM stages WHERE list_contains(s.names, stage)) AS furthest_step,
    (
        SELECT min(ts)
        FROM flat p
        WHERE p.event_name = 'purchase' AND p.user_pseudo_id = s.user_pseudo_id
            AND p.ts > s.ended AND p.ts <= s.ended + INTERVAL 168 HOUR
    ) AS recovered_at
FROM sessions s
WHERE cart_adds > 0 AND purchases = 0
