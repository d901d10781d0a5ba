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
w AS (
    SELECT f.fiscal_year, f.fiscal_week, ds.line_id, CAST(SUM(ds.spend) AS DECIMAL(38,6)) AS spend
    FROM ds LEFT JOIN fiscal_calendar f ON ds.report_date = f.calendar_date
    GROUP BY f.fiscal_year, f.fiscal_week, ds.line_id
)
SELECT w.fiscal_year, w.fiscal_week, w.line_id, w.spend, p.spend AS prev_spend,
       CAST(w.spend - p.spend AS DECIMAL(38,6)) AS change
FROM w LEFT JOIN w p
  ON p.line_id = w.line_id AND p.fiscal_year = w.fiscal_year AND p.fiscal_week = w.fiscal_week - 1
