WITH e AS (
    SELECT * FROM engagement_metrics
    QUALIFY row_number() OVER (
        PARTITION BY report_date, line_id, creative_id, age_band, gender, device_type
        ORDER BY loaded_at DESC) = 1
),
ds AS (
    SELECT report_date, line_id, CAST(COALESCE(SUM(spend), 0) AS DECIMAL(38,6)) AS spend
    FROM e GROUP BY report_date, line_id
),
b AS (
    SELECT d.report_date, d.line_id, d.spend,
           CAST(count(p.spend) AS BIGINT) AS n_prior,
           avg(CAST(p.spend AS DOUBLE)) AS mean_all,
           stddev_samp(CAST(p.spend AS DOUBLE)) AS sd_all
    FROM ds d LEFT JOIN ds p
      ON p.line_id = d.line_id AND p.report_date >= d.report_date - 14 AND p.report_date < d.report_date
    GROUP BY d.report_date, d.line_id, d.spend
)
SELECT report_date, line_id, spend, n_prior,
       CASE WHEN n_prior >= 2 THEN mean_all END AS mean,
       CASE WHEN n_prior >= 2 THEN sd_all END AS stddev,
       COALESCE(n_prior >= 7 AND sd_all > 0 AND abs(CAST(spend AS DOUBLE) - mean_all) > 3 * sd_all, false) AS flagged
FROM b
