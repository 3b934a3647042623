WITH inv AS (SELECT DISTINCT * FROM invoice),
hit AS (
  SELECT r.store_id AS id, NULLIF(i.type, '') AS type, i.person_id, NULLIF(i.status, '') AS status, NULLIF(i.address, '') AS address
  FROM inv i JOIN (SELECT DISTINCT * FROM cash_register) r ON r.id = i.cash_register_id
  WHERE r.store_id IN (SELECT id FROM store)
)
SELECT 'store' AS table_name, id, COUNT(*) AS breaking_invoices
FROM hit
WHERE NOT COALESCE((type = 'order' AND person_id IS NOT NULL AND status IS NOT NULL AND address IS NOT NULL)
                OR (type = 'sale' AND person_id IS NULL AND status IS NULL AND address IS NULL), TRUE)
   OR NOT COALESCE((type = 'sale' AND FALSE) OR (type = 'order'), TRUE)
GROUP BY id
