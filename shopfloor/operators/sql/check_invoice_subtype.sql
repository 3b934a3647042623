SELECT DISTINCT * FROM (
  SELECT 'invoice' AS table_name, 'invoice_order_check' AS rule, concat_ws('|', coalesce(CAST(id AS VARCHAR), '')) AS row_key FROM invoice WHERE NOT coalesce(((NULLIF(type, '') = 'order' AND person_id IS NOT NULL AND NULLIF(status, '') IS NOT NULL AND NULLIF(address, '') IS NOT NULL) OR (NULLIF(type, '') = 'sale' AND person_id IS NULL AND NULLIF(status, '') IS NULL AND NULLIF(address, '') IS NULL)), TRUE)
  UNION ALL
  SELECT 'invoice' AS table_name, 'invoice_sale_check' AS rule, concat_ws('|', coalesce(CAST(id AS VARCHAR), '')) AS row_key FROM invoice WHERE NOT coalesce(((NULLIF(type, '') = 'sale' AND cash_register_id IS NOT NULL) OR (NULLIF(type, '') = 'order' AND cash_register_id IS NULL)), TRUE)
)
