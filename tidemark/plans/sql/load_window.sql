WITH ends AS (SELECT CAST((SELECT min(mx) + 1 FROM (
        SELECT max(report_date) AS mx FROM engagement_metrics
        UNION ALL SELECT max(report_date) FROM conversion_metrics
        UNION ALL SELECT max(report_date) FROM campaign_data)) AS DATE) AS auto_end)
SELECT 'auto' AS scenario, DATE '2026-12-20' AS start_date, auto_end AS end_date, DATE '2026-12-21' < auto_end AS should_load FROM ends
UNION ALL SELECT 'end_override', DATE '2026-12-20', DATE '2026-12-25', true FROM ends
UNION ALL SELECT 'start_override', DATE '2026-12-29', auto_end, DATE '2026-12-30' < auto_end FROM ends
UNION ALL SELECT 'empty_gold', CAST(NULL AS DATE), auto_end, auto_end IS NOT NULL FROM ends
