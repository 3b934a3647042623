WITH lines AS (
  SELECT s.id AS store_id, s.location, p.price * ic.quantity AS v
  FROM (SELECT DISTINCT * FROM store) s
  JOIN (SELECT DISTINCT * FROM cash_register) r ON r.store_id = s.id
  JOIN (SELECT DISTINCT * FROM invoice) i ON i.cash_register_id = r.id AND i.type = 'sale'
  JOIN (SELECT DISTINCT * FROM invoice_contains) ic ON ic.invoice_id = i.id
  JOIN (SELECT DISTINCT * FROM product) p ON p.id = ic.product_id
), totals AS (
  SELECT store_id, location, CAST(SUM(v) AS DECIMAL(38,2)) AS total_sales FROM lines GROUP BY store_id, location
)
SELECT store_id, location, total_sales,
       CASE WHEN total_sales > 1000 THEN 'High'
            WHEN total_sales BETWEEN 500 AND 1000 THEN 'Medium'
            ELSE 'Low' END AS performance_category
FROM totals
ORDER BY total_sales DESC NULLS FIRST
