WITH reached AS (
  SELECT DISTINCT r.store_id
  FROM cash_register r
  JOIN invoice i ON i.cash_register_id = r.id AND i.type = 'sale'
  JOIN invoice_contains ic ON ic.invoice_id = i.id
  JOIN product p ON p.id = ic.product_id
  JOIN store s ON s.id = r.store_id
)
SELECT s.id AS store_id, s.location,
       (SELECT COUNT(*) FROM cash_register r WHERE r.store_id = s.id) AS registers
FROM store s
WHERE s.id NOT IN (SELECT store_id FROM reached)
