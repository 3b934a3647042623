WITH o AS (SELECT DISTINCT id, person_id FROM invoice WHERE type = 'order'),
l AS (SELECT invoice_id, COUNT(*) AS n FROM (SELECT DISTINCT * FROM invoice_contains) GROUP BY invoice_id)
SELECT p.id AS person_id, p.name, COUNT(DISTINCT o.id) AS orders, CAST(COALESCE(SUM(l.n), 0) AS BIGINT) AS lines
FROM person p JOIN o ON o.person_id = p.id LEFT JOIN l ON l.invoice_id = o.id
WHERE p.type = 'customer'
GROUP BY p.id, p.name
