SELECT 'engagement_metrics' AS source, 'impressions' AS measure, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE impressions IS NULL) AS BIGINT) AS null_values, CAST(count(*) FILTER (WHERE impressions < 0) AS BIGINT) AS negative_values FROM engagement_metrics
UNION ALL
SELECT 'engagement_metrics' AS source, 'clicks' AS measure, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE clicks IS NULL) AS BIGINT) AS null_values, CAST(count(*) FILTER (WHERE clicks < 0) AS BIGINT) AS negative_values FROM engagement_metrics
UNION ALL
SELECT 'engagement_metrics' AS source, 'spend' AS measure, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE spend IS NULL) AS BIGINT) AS null_values, CAST(count(*) FILTER (WHERE spend < 0) AS BIGINT) AS negative_values FROM engagement_metrics
UNION ALL
SELECT 'conversion_metrics' AS source, 'conversions' AS measure, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE conversions IS NULL) AS BIGINT) AS null_values, CAST(count(*) FILTER (WHERE conversions < 0) AS BIGINT) AS negative_values FROM conversion_metrics
UNION ALL
SELECT 'conversion_metrics' AS source, 'revenue' AS measure, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE revenue IS NULL) AS BIGINT) AS null_values, CAST(count(*) FILTER (WHERE revenue < 0) AS BIGINT) AS negative_values FROM conversion_metrics
UNION ALL
SELECT 'product_metrics' AS source, 'units' AS measure, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE units IS NULL) AS BIGINT) AS null_values, CAST(count(*) FILTER (WHERE units < 0) AS BIGINT) AS negative_values FROM product_metrics
UNION ALL
SELECT 'product_metrics' AS source, 'revenue' AS measure, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE CAST(round_even(TRY_CAST(trim(revenue) AS DECIMAL(38,19)), 9) AS DECIMAL(38,9)) IS NULL) AS BIGINT) AS null_values, CAST(count(*) FILTER (WHERE CAST(round_even(TRY_CAST(trim(revenue) AS DECIMAL(38,19)), 9) AS DECIMAL(38,9)) < 0) AS BIGINT) AS negative_values FROM product_metrics
UNION ALL
SELECT 'program_spend' AS source, 'spend' AS measure, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE spend IS NULL) AS BIGINT) AS null_values, CAST(count(*) FILTER (WHERE spend < 0) AS BIGINT) AS negative_values FROM program_spend
UNION ALL
SELECT 'program_spend' AS source, 'impressions' AS measure, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE impressions IS NULL) AS BIGINT) AS null_values, CAST(count(*) FILTER (WHERE impressions < 0) AS BIGINT) AS negative_values FROM program_spend
UNION ALL
SELECT 'program_spend' AS source, 'clicks' AS measure, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE clicks IS NULL) AS BIGINT) AS null_values, CAST(count(*) FILTER (WHERE clicks < 0) AS BIGINT) AS negative_values FROM program_spend
UNION ALL
SELECT 'enterprise_spend' AS source, 'spend' AS measure, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE spend IS NULL) AS BIGINT) AS null_values, CAST(count(*) FILTER (WHERE spend < 0) AS BIGINT) AS negative_values FROM enterprise_spend
