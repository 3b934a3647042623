WITH lines AS (
    SELECT DISTINCT invoice_id, product_id
    FROM invoice_contains
    WHERE quantity > 0
      AND invoice_id IN (SELECT id FROM invoice WHERE type IN ('sale', 'order'))
      AND product_id IN (SELECT id FROM product)
), counts AS (
    SELECT product_id, count(*) AS invoices FROM lines GROUP BY product_id
), pairs AS (
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS invoices_together
    FROM lines a JOIN lines b ON a.invoice_id = b.invoice_id AND a.product_id < b.product_id
    GROUP BY ALL
)
SELECT product_a, product_b, invoices_together, a.invoices AS invoices_a, b.invoices AS invoices_b,
       invoices_together::DOUBLE * (SELECT count(DISTINCT invoice_id) FROM lines) / (a.invoices::DOUBLE * b.invoices) AS lift
FROM pairs JOIN counts a ON a.product_id = product_a JOIN counts b ON b.product_id = product_b
