WITH lines AS (
  SELECT l.product_id, l.quantity, datediff('month', DATE '2025-12-01', try_cast(i.date AS DATE)) AS month
  FROM (SELECT DISTINCT * FROM invoice_contains) l JOIN invoice i ON i.id = l.invoice_id
  WHERE l.quantity > 0 AND i.type IN ('sale', 'order') AND l.product_id IN (SELECT id FROM product)
    AND regexp_full_match(i.date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_cast(i.date AS DATE) IS NOT NULL
), seen AS (SELECT min(month) AS first FROM lines)
SELECT product_id,
  CAST(coalesce(sum(quantity) FILTER (month = -1), 0) AS BIGINT) AS units_previous,
  CAST(coalesce(sum(quantity) FILTER (month = 0), 0) AS BIGINT) AS units_actual,
  coalesce(sum(quantity) FILTER (month BETWEEN -12 AND -1), 0) / CAST(greatest(1, least(12, 0 - any_value(first))) AS DOUBLE) AS forecast_check,
  coalesce(sum(quantity) FILTER (month BETWEEN -11 AND 0), 0) / CAST(greatest(1, least(12, 1 - any_value(first))) AS DOUBLE) AS forecast_next
FROM lines, seen WHERE month <= 0 GROUP BY product_id
