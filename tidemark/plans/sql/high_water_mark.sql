WITH e AS (
    SELECT * FROM engagement_metrics
    QUALIFY row_number() OVER (
        PARTITION BY report_date, line_id, creative_id, age_band, gender, device_type
        ORDER BY loaded_at DESC) = 1
),
c AS (
    SELECT * FROM conversion_metrics
    QUALIFY row_number() OVER (
        PARTITION BY report_date, line_id, creative_id, age_band, gender, device_type
        ORDER BY loaded_at DESC) = 1
)
SELECT CAST(max(report_date) AS DATE) AS start_date
FROM (SELECT report_date FROM e UNION ALL SELECT report_date FROM c)
WHERE report_date < (SELECT min(mx) + 1 FROM (
        SELECT max(report_date) AS mx FROM engagement_metrics
        UNION ALL SELECT max(report_date) FROM conversion_metrics
        UNION ALL SELECT max(report_date) FROM campaign_data))
