SELECT s.location, CAST(SUM(c.quantity) AS BIGINT) AS total_quantity
FROM store s JOIN (SELECT DISTINCT * FROM store_contains) c ON c.store_id = s.id
GROUP BY s.location
