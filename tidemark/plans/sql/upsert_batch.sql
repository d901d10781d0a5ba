WITH t AS (
    SELECT * FROM campaign_data
    WHERE loaded_at < TIMESTAMPTZ '2026-10-01 00:00:00+00'
    QUALIFY row_number() OVER (PARTITION BY report_date, line_id ORDER BY loaded_at DESC) = 1
),
b AS (
    SELECT * FROM campaign_data
    QUALIFY row_number() OVER (PARTITION BY report_date, line_id ORDER BY loaded_at DESC) = 1
)
SELECT * FROM b WHERE report_date BETWEEN DATE '2026-09-25' AND DATE '2026-10-05'
UNION ALL
SELECT * FROM t
WHERE report_date < DATE '2026-10-01'
  AND NOT (report_date BETWEEN DATE '2026-09-25' AND DATE '2026-10-05'
           AND EXISTS (SELECT 1 FROM b WHERE b.report_date = t.report_date AND b.line_id = t.line_id))
