SELECT person_id, cash_register_id, start_time, MAX(finish_time) AS finish_time, COUNT(*) AS versions
FROM (SELECT DISTINCT * FROM operates)
GROUP BY person_id, cash_register_id, start_time
