-- uses: sessions
SELECT
    device_category,
    stage_no,
    stage,
    reaching AS sessions,
    reaching / total AS share_of_all,
    reaching / nullif(lag(reaching) OVER (PARTITION BY device_category ORDER BY stage_no), 0) AS ratio_to_previous
FROM (
    SELECT device_category, stage_no, stage, count(*) AS total, count(*)
        FILTER (list_contains(names, stage)) AS reaching
    FROM sessions, stages
    GROUP BY 1, 2, 3
)
