SELECT p.name, o.cash_register_id
FROM (SELECT DISTINCT * FROM operates) o
JOIN person p ON p.id = o.person_id AND p.type = 'employee'
JOIN (SELECT DISTINCT id FROM cash_register) r ON r.id = o.cash_register_id
