SELECT p.id AS person_id, p.name, COUNT(*) AS shifts, COUNT(DISTINCT o.cash_register_id) AS registers,
       COUNT(*) FILTER (WHERE o.finish_time IS NULL) AS open_shifts
FROM person p JOIN (SELECT DISTINCT * FROM operates) o ON o.person_id = p.id
WHERE p.type = 'employee'
GROUP BY p.id, p.name
