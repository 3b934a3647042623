SELECT seq, (SELECT COALESCE(MAX(id), 0) FROM invoice) + ROW_NUMBER() OVER (ORDER BY seq) AS invoice_id
FROM (SELECT DISTINCT seq FROM sale_request)
