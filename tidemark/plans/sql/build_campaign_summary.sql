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
SELECT u.feed, f.fiscal_year, f.fiscal_month,
       CAST(COALESCE(SUM(u.spend), 0) AS DECIMAL(38,2)) AS spend,
       CAST(CASE WHEN u.feed = 'program' THEN COALESCE(SUM(u.impressions), 0) END AS BIGINT) AS impressions
FROM u LEFT JOIN fiscal_calendar f ON u.report_date = f.calendar_date
GROUP BY u.feed, f.fiscal_year, f.fiscal_month
