WITH e AS (
    SELECT * FROM engagement_metrics
    QUALIFY row_number() OVER (
        PARTITION BY report_date, line_id, creative_id, age_band, gender, device_type
        ORDER BY loaded_at DESC) = 1
),
m AS (
    SELECT * FROM campaign_data
    QUALIFY row_number() OVER (PARTITION BY report_date, line_id ORDER BY loaded_at DESC) = 1
),
fl AS (
    SELECT line_id, min(report_date) AS first_date, max(report_date) AS last_date,
           CAST(count(DISTINCT report_date) AS BIGINT) AS active_days
    FROM engagement_metrics GROUP BY line_id
),
t AS (
    SELECT line_id, CAST(COALESCE(SUM(impressions), 0) AS BIGINT) AS impressions,
           CAST(COALESCE(SUM(spend), 0) AS DECIMAL(38,6)) AS spend
    FROM e GROUP BY line_id
),
lc AS (SELECT line_id, arg_max(campaign_id, report_date) AS latest_campaign_id FROM m GROUP BY line_id)
SELECT fl.line_id, fl.first_date, fl.last_date, fl.active_days, t.impressions, t.spend, lc.latest_campaign_id
FROM fl JOIN t ON fl.line_id = t.line_id LEFT JOIN lc ON fl.line_id = lc.line_id
