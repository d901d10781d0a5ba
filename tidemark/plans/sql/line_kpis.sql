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
),
f AS (
    SELECT line_id, impressions, clicks, spend, CAST(NULL AS BIGINT) AS conversions, CAST(NULL AS DECIMAL(18,6)) AS revenue FROM e
    UNION ALL SELECT line_id, NULL, NULL, NULL, conversions, revenue FROM c
),
a AS (
    SELECT line_id,
           CAST(COALESCE(SUM(impressions), 0) AS BIGINT) AS impressions,
           CAST(COALESCE(SUM(clicks), 0) AS BIGINT) AS clicks,
           CAST(COALESCE(SUM(spend), 0) AS DECIMAL(38,6)) AS spend,
           CAST(COALESCE(SUM(conversions), 0) AS BIGINT) AS conversions,
           CAST(COALESCE(SUM(revenue), 0) AS DECIMAL(38,6)) AS revenue
    FROM f GROUP BY line_id
)
SELECT *,
       CASE WHEN impressions <> 0 THEN CAST(clicks AS DOUBLE) / impressions END AS ctr,
       CASE WHEN clicks <> 0 THEN CAST(spend AS DOUBLE) / clicks END AS cpc,
       CASE WHEN clicks <> 0 THEN CAST(conversions AS DOUBLE) / clicks END AS cvr,
       CASE WHEN spend <> 0 THEN CAST(revenue AS DOUBLE) / CAST(spend AS DOUBLE) END AS roas
FROM a
