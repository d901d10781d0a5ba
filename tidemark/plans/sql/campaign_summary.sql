WITH x AS (
    SELECT * FROM enterprise_spend
    QUALIFY row_number() OVER (PARTITION BY report_date, campaign_id ORDER BY loaded_at DESC) = 1
),
u AS (
    SELECT 'program' AS feed, report_date, campaign_id, spend, impressions, clicks, CAST(NULL AS VARCHAR) AS status
    FROM program_spend
    UNION ALL
    SELECT 'enterprise', report_date, campaign_id, spend, NULL, NULL, status FROM x
)
SELECT feed, report_date, campaign_id,
       CAST(COALESCE(SUM(spend), 0) AS DECIMAL(38,2)) AS spend,
       CAST(CASE WHEN feed = 'program' THEN COALESCE(SUM(impressions), 0) END AS BIGINT) AS impressions,
       CAST(CASE WHEN feed = 'program' THEN COALESCE(SUM(clicks), 0) END AS BIGINT) AS clicks,
       max(status) AS status
FROM u GROUP BY feed, report_date, campaign_id
