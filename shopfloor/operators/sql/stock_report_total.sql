SELECT CAST(1 AS BIGINT) AS stock_id,
       CAST(CASE WHEN COUNT(*) = COUNT(c.quantity * p.price)
                 THEN COALESCE(SUM(c.quantity * p.price), 0) END AS DECIMAL(38,2)) AS total_value
FROM (SELECT DISTINCT * FROM stock_contains WHERE stock_id = 1) c
JOIN (SELECT DISTINCT * FROM product) p ON p.id = c.product_id
