SELECT revenue AS revenue_text, CAST(round_even(TRY_CAST(trim(revenue) AS DECIMAL(38,19)), 9) AS DECIMAL(38,9)) AS value
FROM (SELECT DISTINCT revenue FROM product_metrics)
