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
d AS (SELECT CAST(unnest(generate_series(DATE '2026-12-19', DATE '2026-12-30', INTERVAL 1 DAY)) AS DATE) AS report_date),
ne AS (SELECT report_date, count(*) AS n FROM e GROUP BY report_date),
nc AS (SELECT report_date, count(*) AS n FROM c GROUP BY report_date)
SELECT d.report_date,
       CAST(COALESCE(ne.n, 0) AS BIGINT) AS engagement_rows,
       CAST(COALESCE(nc.n, 0) AS BIGINT) AS conversion_rows,
       CASE WHEN COALESCE(ne.n, 0) > 0 AND COALESCE(nc.n, 0) > 0 THEN 'OK'
            WHEN COALESCE(ne.n, 0) = 0 AND COALESCE(nc.n, 0) = 0 THEN 'MISSING_BOTH'
            WHEN COALESCE(ne.n, 0) = 0 THEN 'MISSING_ENGAGEMENT'
            ELSE 'MISSING_CONVERSION' END AS status
FROM d LEFT JOIN ne ON d.report_date = ne.report_date LEFT JOIN nc ON d.report_date = nc.report_date
