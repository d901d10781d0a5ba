SELECT 'engagement' AS source, report_date,
       CAST(COALESCE(SUM(first_v), 0) AS DECIMAL(38,6)) AS first_total,
       CAST(COALESCE(SUM(cur_v), 0) AS DECIMAL(38,6)) AS current_total,
       CAST(COALESCE(SUM(cur_v), 0) - COALESCE(SUM(first_v), 0) AS DECIMAL(38,6)) AS change
FROM (
    SELECT report_date, arg_min_null(spend, loaded_at) AS first_v, arg_max_null(spend, loaded_at) AS cur_v
    FROM engagement_metrics
    GROUP BY report_date, line_id, creative_id, age_band, gender, device_type
)
GROUP BY report_date
UNION ALL
SELECT 'conversion' AS source, report_date,
       CAST(COALESCE(SUM(first_v), 0) AS DECIMAL(38,6)) AS first_total,
       CAST(COALESCE(SUM(cur_v), 0) AS DECIMAL(38,6)) AS current_total,
       CAST(COALESCE(SUM(cur_v), 0) - COALESCE(SUM(first_v), 0) AS DECIMAL(38,6)) AS change
FROM (
    SELECT report_date, arg_min_null(revenue, loaded_at) AS first_v, arg_max_null(revenue, loaded_at) AS cur_v
    FROM conversion_metrics
    GROUP BY report_date, line_id, creative_id, age_band, gender, device_type
)
GROUP BY report_date
