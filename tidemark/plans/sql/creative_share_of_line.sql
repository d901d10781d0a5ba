WITH e AS (
    SELECT * FROM engagement_metrics
    QUALIFY row_number() OVER (
        PARTITION BY report_date, line_id, creative_id, age_band, gender, device_type
        ORDER BY loaded_at DESC) = 1
),
s AS (
    SELECT line_id, creative_id, CAST(COALESCE(SUM(spend), 0) AS DECIMAL(38,6)) AS spend,
           CAST(COALESCE(SUM(impressions), 0) AS BIGINT) AS impressions
    FROM e GROUP BY line_id, creative_id
)
SELECT *,
       CASE WHEN SUM(spend) OVER (PARTITION BY line_id) <> 0
            THEN CAST(spend AS DOUBLE) / CAST(SUM(spend) OVER (PARTITION BY line_id) AS DOUBLE) END AS spend_share,
       CASE WHEN SUM(impressions) OVER (PARTITION BY line_id) <> 0
            THEN CAST(impressions AS DOUBLE) / SUM(impressions) OVER (PARTITION BY line_id) END AS impression_share
FROM s
