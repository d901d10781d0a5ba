WITH e AS (
    SELECT * FROM engagement_metrics
    QUALIFY row_number() OVER (
        PARTITION BY report_date, line_id, creative_id, age_band, gender, device_type
        ORDER BY loaded_at DESC) = 1
)
SELECT * FROM e
