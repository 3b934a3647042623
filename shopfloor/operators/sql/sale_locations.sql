SELECT i.id AS invoice_id, i.cash_register_id, s.location AS store_location
FROM invoice i
JOIN cash_register r ON r.id = i.cash_register_id
JOIN store s ON s.id = r.store_id
WHERE i.type = 'sale'
