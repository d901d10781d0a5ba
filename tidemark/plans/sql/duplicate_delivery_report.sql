SELECT 'engagement_metrics' AS source, rd AS report_date,
       CAST(SUM(n_rows) AS BIGINT) AS rows,
       CAST(SUM(n_rows) - SUM(n_versions) AS BIGINT) AS exact_repeats,
       CAST(count(*) FILTER (WHERE n_versions > 1) AS BIGINT) AS restated_keys,
       CAST(count(*) AS BIGINT) AS current_rows
FROM (
    SELECT report_date, line_id, creative_id, age_band, gender, device_type, any_value(report_date) AS rd, count(*) AS n_rows, count(DISTINCT loaded_at) AS n_versions
    FROM engagement_metrics GROUP BY report_date, line_id, creative_id, age_band, gender, device_type
)
GROUP BY rd
UNION ALL
SELECT 'conversion_metrics' AS source, rd AS report_date,
       CAST(SUM(n_rows) AS BIGINT) AS rows,
       CAST(SUM(n_rows) - SUM(n_versions) AS BIGINT) AS exact_repeats,
       CAST(count(*) FILTER (WHERE n_versions > 1) AS BIGINT) AS restated_keys,
       CAST(count(*) AS BIGINT) AS current_rows
FROM (
    SELECT report_date, line_id, creative_id, age_band, gender, device_type, any_value(report_date) AS rd, count(*) AS n_rows, count(DISTINCT loaded_at) AS n_versions
    FROM conversion_metrics GROUP BY report_date, line_id, creative_id, age_band, gender, device_type
)
GROUP BY rd
UNION ALL
SELECT 'product_metrics' AS source, rd AS report_date,
       CAST(SUM(n_rows) AS BIGINT) AS rows,
       CAST(SUM(n_rows) - SUM(n_versions) AS BIGINT) AS exact_repeats,
       CAST(count(*) FILTER (WHERE n_versions > 1) AS BIGINT) AS restated_keys,
       CAST(count(*) AS BIGINT) AS current_rows
FROM (
    SELECT report_date, line_id, creative_id, sku_id, any_value(CASE
               WHEN report_date ~ '^[0-9]{4}-[0-9]{2}-[0-9]{2}$'
                   THEN CAST(try_strptime(report_date, '%Y-%m-%d') AS DATE)
               WHEN report_date ~ '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$'
                   THEN CAST(try_strptime(report_date, '%Y-%m-%d %H:%M:%S') AS DATE)
               WHEN report_date ~ '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$'
                   THEN CAST(try_strptime(report_date, '%m/%d/%Y') AS DATE)
               WHEN report_date ~ '^[0-9]{8}$'
                   THEN CAST(try_strptime(report_date, '%Y%m%d') AS DATE)
           END) AS rd, count(*) AS n_rows, count(DISTINCT loaded_at) AS n_versions
    FROM product_metrics GROUP BY report_date, line_id, creative_id, sku_id
)
GROUP BY rd
UNION ALL
SELECT 'campaign_data' AS source, rd AS report_date,
       CAST(SUM(n_rows) AS BIGINT) AS rows,
       CAST(SUM(n_rows) - SUM(n_versions) AS BIGINT) AS exact_repeats,
       CAST(count(*) FILTER (WHERE n_versions > 1) AS BIGINT) AS restated_keys,
       CAST(count(*) AS BIGINT) AS current_rows
FROM (
    SELECT report_date, line_id, any_value(report_date) AS rd, count(*) AS n_rows, count(DISTINCT loaded_at) AS n_versions
    FROM campaign_data GROUP BY report_date, line_id
)
GROUP BY rd
UNION ALL
SELECT 'enterprise_spend' AS source, rd AS report_date,
       CAST(SUM(n_rows) AS BIGINT) AS rows,
       CAST(SUM(n_rows) - SUM(n_versions) AS BIGINT) AS exact_repeats,
       CAST(count(*) FILTER (WHERE n_versions > 1) AS BIGINT) AS restated_keys,
       CAST(count(*) AS BIGINT) AS current_rows
FROM (
    SELECT report_date, campaign_id, any_value(report_date) AS rd, count(*) AS n_rows, count(DISTINCT loaded_at) AS n_versions
    FROM enterprise_spend GROUP BY report_date, campaign_id
)
GROUP BY rd
