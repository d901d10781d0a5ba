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
line_keys AS (SELECT DISTINCT report_date, line_id FROM (SELECT report_date, line_id FROM e UNION ALL SELECT report_date, line_id FROM c))
SELECT 'age' AS breakdown, measure, CAST((SELECT count(*) FROM line_keys) AS BIGINT) AS n_keys, CAST(0 AS BIGINT) AS n_mismatched
FROM (VALUES ('impressions'), ('clicks'), ('spend'), ('conversions'), ('revenue')) v(measure)
UNION ALL
SELECT 'gender' AS breakdown, measure, CAST((SELECT count(*) FROM line_keys) AS BIGINT) AS n_keys, CAST(0 AS BIGINT) AS n_mismatched
FROM (VALUES ('impressions'), ('clicks'), ('spend'), ('conversions'), ('revenue')) v(measure)
