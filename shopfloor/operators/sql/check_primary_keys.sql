SELECT DISTINCT * FROM (
  SELECT 'product' AS table_name, 'primary_key' AS rule, concat_ws('|', coalesce(CAST(id AS VARCHAR), '')) AS row_key FROM product GROUP BY id HAVING COUNT(*) > 1 OR (id IS NULL OR CAST(id AS VARCHAR) = '')
  UNION ALL
  SELECT 'stock' AS table_name, 'primary_key' AS rule, concat_ws('|', coalesce(CAST(id AS VARCHAR), '')) AS row_key FROM stock GROUP BY id HAVING COUNT(*) > 1 OR (id IS NULL OR CAST(id AS VARCHAR) = '')
  UNION ALL
  SELECT 'store' AS table_name, 'primary_key' AS rule, concat_ws('|', coalesce(CAST(id AS VARCHAR), '')) AS row_key FROM store GROUP BY id HAVING COUNT(*) > 1 OR (id IS NULL OR CAST(id AS VARCHAR) = '')
  UNION ALL
  SELECT 'cash_register' AS table_name, 'primary_key' AS rule, concat_ws('|', coalesce(CAST(id AS VARCHAR), '')) AS row_key FROM cash_register GROUP BY id HAVING COUNT(*) > 1 OR (id IS NULL OR CAST(id AS VARCHAR) = '')
  UNION ALL
  SELECT 'person' AS table_name, 'primary_key' AS rule, concat_ws('|', coalesce(CAST(id AS VARCHAR), '')) AS row_key FROM person GROUP BY id HAVING COUNT(*) > 1 OR (id IS NULL OR CAST(id AS VARCHAR) = '')
  UNION ALL
  SELECT 'invoice' AS table_name, 'primary_key' AS rule, concat_ws('|', coalesce(CAST(id AS VARCHAR), '')) AS row_key FROM invoice GROUP BY id HAVING COUNT(*) > 1 OR (id IS NULL OR CAST(id AS VARCHAR) = '')
  UNION ALL
  SELECT 'invoice_contains' AS table_name, 'primary_key' AS rule, concat_ws('|', coalesce(CAST(invoice_id AS VARCHAR), ''), coalesce(CAST(product_id AS VARCHAR), '')) AS row_key FROM invoice_contains GROUP BY invoice_id, product_id HAVING COUNT(*) > 1 OR (invoice_id IS NULL OR CAST(invoice_id AS VARCHAR) = '') OR (product_id IS NULL OR CAST(product_id AS VARCHAR) = '')
  UNION ALL
  SELECT 'stock_contains' AS table_name, 'primary_key' AS rule, concat_ws('|', coalesce(CAST(stock_id AS VARCHAR), ''), coalesce(CAST(product_id AS VARCHAR), '')) AS row_key FROM stock_contains GROUP BY stock_id, product_id HAVING COUNT(*) > 1 OR (stock_id IS NULL OR CAST(stock_id AS VARCHAR) = '') OR (product_id IS NULL OR CAST(product_id AS VARCHAR) = '')
  UNION ALL
  SELECT 'store_contains' AS table_name, 'primary_key' AS rule, concat_ws('|', coalesce(CAST(store_id AS VARCHAR), ''), coalesce(CAST(product_id AS VARCHAR), '')) AS row_key FROM store_contains GROUP BY store_id, product_id HAVING COUNT(*) > 1 OR (store_id IS NULL OR CAST(store_id AS VARCHAR) = '') OR (product_id IS NULL OR CAST(product_id AS VARCHAR) = '')
  UNION ALL
  SELECT 'operates' AS table_name, 'primary_key' AS rule, concat_ws('|', coalesce(CAST(person_id AS VARCHAR), ''), coalesce(CAST(cash_register_id AS VARCHAR), ''), coalesce(CAST(start_time AS VARCHAR), '')) AS row_key FROM operates GROUP BY person_id, cash_register_id, start_time HAVING COUNT(*) > 1 OR (person_id IS NULL OR CAST(person_id AS VARCHAR) = '') OR (cash_register_id IS NULL OR CAST(cash_register_id AS VARCHAR) = '') OR (start_time IS NULL OR CAST(start_time AS VARCHAR) = '')
)
