SELECT 'engagement_metrics' AS source, report_date, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE loaded_at >= CAST(report_date + 2 AS TIMESTAMP) AT TIME ZONE 'UTC') AS BIGINT) AS late_rows FROM engagement_metrics GROUP BY report_date
UNION ALL
SELECT 'conversion_metrics' AS source, report_date, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE loaded_at >= CAST(report_date + 2 AS TIMESTAMP) AT TIME ZONE 'UTC') AS BIGINT) AS late_rows FROM conversion_metrics GROUP BY report_date
UNION ALL
SELECT 'campaign_data' AS source, report_date, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE loaded_at >= CAST(report_date + 2 AS TIMESTAMP) AT TIME ZONE 'UTC') AS BIGINT) AS late_rows FROM campaign_data GROUP BY report_date
UNION ALL
SELECT 'enterprise_spend' AS source, report_date, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE loaded_at >= CAST(report_date + 2 AS TIMESTAMP) AT TIME ZONE 'UTC') AS BIGINT) AS late_rows FROM enterprise_spend GROUP BY report_date
