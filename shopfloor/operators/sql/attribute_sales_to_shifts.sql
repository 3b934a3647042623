WITH sales AS (
    SELECT DISTINCT id AS invoice_id, cash_register_id, time FROM invoice WHERE type = 'sale'
), timed AS (
    SELECT * FROM sales
    WHERE regexp_full_match(time, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z')
), shifts AS (
    SELECT DISTINCT * FROM operates
    WHERE regexp_full_match(start_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z')
      AND coalesce(regexp_full_match(finish_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z'), true)
), covering AS (
    SELECT invoice_id, person_id, start_time
    FROM timed JOIN shifts USING (cash_register_id)
    WHERE start_time <= time AND (finish_time IS NULL OR time <= finish_time)
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY invoice_id ORDER BY start_time DESC, person_id) AS place FROM covering
), people AS (
    SELECT invoice_id, count(DISTINCT person_id) AS people FROM covering GROUP BY invoice_id
)
SELECT invoice_id, cash_register_id, person_id, start_time AS shift_start, coalesce(people, 0) AS people
FROM sales
LEFT JOIN (SELECT * FROM ranked WHERE place = 1) USING (invoice_id)
LEFT JOIN people USING (invoice_id)
