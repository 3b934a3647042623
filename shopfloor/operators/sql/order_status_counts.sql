SELECT status, COUNT(DISTINCT id) AS orders FROM invoice WHERE type = 'order' GROUP BY status
