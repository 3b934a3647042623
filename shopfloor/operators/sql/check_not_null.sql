SELECT DISTINCT * FROM (
  SELECT 'product' AS table_name, 'not_null:name' AS rule, concat_ws('|', coalesce(CAST(id AS VARCHAR), '')) AS row_key FROM product WHERE (name IS NULL OR CAST(name AS VARCHAR) = '')
  UNION ALL
  SELECT 'stock' AS table_name, 'not_null:location' AS rule, concat_ws('|', coalesce(CAST(id AS VARCHAR), '')) AS row_key FROM stock WHERE (location IS NULL OR CAST(location AS VARCHAR) = '')
  UNION ALL
  SELECT 'store' AS table_name, 'not_null:location' AS rule, concat_ws('|', coalesce(CAST(id AS VARCHAR), '')) AS row_key FROM store WHERE (location IS NULL OR CAST(location AS VARCHAR) = '')
  UNION ALL
  SELECT 'cash_register' AS table_name, 'not_null:store_id' AS rule, concat_ws('|', coalesce(CAST(id AS VARCHAR), '')) AS row_key FROM cash_register WHERE (store_id IS NULL OR CAST(store_id AS VARCHAR) = '')
  UNION ALL
  SELECT 'person' AS table_name, 'not_null:name' AS rule, concat_ws('|', coalesce(CAST(id AS VARCHAR), '')) AS row_key FROM person WHERE (name IS NULL OR CAST(name AS VARCHAR) = '')
  UNION ALL
  SELECT 'person' AS table_name, 'not_null:type' AS rule, concat_ws('|', coalesce(CAST(id AS VARCHAR), '')) AS row_key FROM person WHERE (type IS NULL OR CAST(type AS VARCHAR) = '')
  UNION ALL
  SELECT 'invoice' AS table_name, 'not_null:time' AS rule, concat_ws('|', coalesce(CAST(id AS VARCHAR), '')) AS row_key FROM invoice WHERE (time IS NULL OR CAST(time AS VARCHAR) = '')
  UNION ALL
  SELECT 'invoice' AS table_name, 'not_null:date' AS rule, concat_ws('|', coalesce(CAST(id AS VARCHAR), '')) AS row_key FROM invoice WHERE (date IS NULL OR CAST(date AS VARCHAR) = '')
  UNION ALL
  SELECT 'invoice' AS table_name, 'not_null:type' AS rule, concat_ws('|', coalesce(CAST(id AS VARCHAR), '')) AS row_key FROM invoice WHERE (type IS NULL OR CAST(type AS VARCHAR) = '')
  UNION ALL
  SELECT 'stock_contains' AS table_name, 'not_null:quantity' AS rule, concat_ws('|', coalesce(CAST(stock_id AS VARCHAR), ''), coalesce(CAST(product_id AS VARCHAR), '')) AS row_key FROM stock_contains WHERE (quantity IS NULL OR CAST(quantity AS VARCHAR) = '')
  UNION ALL
  SELECT 'store_contains' AS table_name, 'not_null:quantity' AS rule, concat_ws('|', coalesce(CAST(store_id AS VARCHAR), ''), coalesce(CAST(product_id AS VARCHAR), '')) AS row_key FROM store_contains WHERE (quantity IS NULL OR CAST(quantity AS VARCHAR) = '')
  UNION ALL
  SELECT 'invoice_contains' AS table_name, 'not_null:quantity' AS rule, concat_ws('|', coalesce(CAST(invoice_id AS VARCHAR), ''), coalesce(CAST(product_id AS VARCHAR), '')) AS row_key FROM invoice_contains WHERE (quantity IS NULL OR CAST(quantity AS VARCHAR) = '')
)
