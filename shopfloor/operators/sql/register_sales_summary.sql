WITH l AS (
  SELECT ic.invoice_id, COUNT(*) AS n, SUM(p.price * ic.quantity) AS v
  FROM (SELECT DISTINCT * FROM invoice_contains) ic
  JOIN (SELECT DISTINCT * FROM product) p ON p.id = ic.product_id
  GROUP BY ic.invoice_id
)
SELECT r.id AS cash_register_id, r.store_id, COUNT(DISTINCT i.id) AS sales,
       CAST(COALESCE(SUM(l.n), 0) AS BIGINT) AS lines, CAST(SUM(l.v) AS DECIMAL(38,2)) AS total_sales
FROM invoice i JOIN cash_register r ON r.id = i.cash_register_id
LEFT JOIN l ON l.invoice_id = i.id
WHERE i.type = 'sale'
GROUP BY r.id, r.store_id
