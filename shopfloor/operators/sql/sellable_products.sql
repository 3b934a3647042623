SELECT p.name, p.price
FROM (SELECT DISTINCT * FROM product) p
WHERE p.id IN (
  SELECT c.product_id FROM store_contains c
  JOIN store s ON s.id = c.store_id
  WHERE EXISTS (SELECT 1 FROM cash_register r WHERE r.store_id = s.id)
)
