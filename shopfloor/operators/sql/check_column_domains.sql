SELECT DISTINCT * FROM (
  SELECT 'product' AS table_name, 'width:name' AS rule, concat_ws('|', coalesce(CAST(id AS VARCHAR), '')) AS row_key FROM product WHERE length(name) > 100
  UNION ALL
  SELECT 'product' AS table_name, 'width:size' AS rule, concat_ws('|', coalesce(CAST(id AS VARCHAR), '')) AS row_key FROM product WHERE length(size) > 50
  UNION ALL
  SELECT 'stock' AS table_name, 'width:location' AS rule, concat_ws('|', coalesce(CAST(id AS VARCHAR), '')) AS row_key FROM stock WHERE length(location) > 100
  UNION ALL
  SELECT 'store' AS table_name, 'width:location' AS rule, concat_ws('|', coalesce(CAST(id AS VARCHAR), '')) AS row_key FROM store WHERE length(location) > 100
  UNION ALL
  SELECT 'person' AS table_name, 'width:name' AS rule, concat_ws('|', coalesce(CAST(id AS VARCHAR), '')) AS row_key FROM person WHERE length(name) > 100
  UNION ALL
  SELECT 'person' AS table_name, 'width:contact' AS rule, concat_ws('|', coalesce(CAST(id AS VARCHAR), '')) AS row_key FROM person WHERE length(contact) > 100
  UNION ALL
  SELECT 'person' AS table_name, 'width:type' AS rule, concat_ws('|', coalesce(CAST(id AS VARCHAR), '')) AS row_key FROM person WHERE length(type) > 100
  UNION ALL
  SELECT 'person' AS table_name, 'width:email' AS rule, concat_ws('|', coalesce(CAST(id AS VARCHAR), '')) AS row_key FROM person WHERE length(email) > 100
  UNION ALL
  SELECT 'person' AS table_name, 'width:password' AS rule, concat_ws('|', coalesce(CAST(id AS VARCHAR), '')) AS row_key FROM person WHERE length(password) > 100
  UNION ALL
  SELECT 'person' AS table_name, 'width:role' AS rule, concat_ws('|', coalesce(CAST(id AS VARCHAR), '')) AS row_key FROM person WHERE length(role) > 100
  UNION ALL
  SELECT 'person' AS table_name, 'width:salary' AS rule, concat_ws('|', coalesce(CAST(id AS VARCHAR), '')) AS row_key FROM person WHERE length(salary) > 100
  UNION ALL
  SELECT 'invoice' AS table_name, 'width:time' AS rule, concat_ws('|', coalesce(CAST(id AS VARCHAR), '')) AS row_key FROM invoice WHERE length(time) > 100
  UNION ALL
  SELECT 'invoice' AS table_name, 'width:date' AS rule, concat_ws('|', coalesce(CAST(id AS VARCHAR), '')) AS row_key FROM invoice WHERE length(date) > 100
  UNION ALL
  SELECT 'invoice' AS table_name, 'width:type' AS rule, concat_ws('|', coalesce(CAST(id AS VARCHAR), '')) AS row_key FROM invoice WHERE length(type) > 100
  UNION ALL
  SELECT 'invoice' AS table_name, 'width:status' AS rule, concat_ws('|', coalesce(CAST(id AS VARCHAR), '')) AS row_key FROM invoice WHERE length(status) > 100
  UNION ALL
  SELECT 'invoice' AS table_name, 'width:address' AS rule, concat_ws('|', coalesce(CAST(id AS VARCHAR), '')) AS row_key FROM invoice WHERE length(address) > 100
  UNION ALL
  SELECT 'operates' AS table_name, 'width:start_time' AS rule, concat_ws('|', coalesce(CAST(person_id AS VARCHAR), ''), coalesce(CAST(cash_register_id AS VARCHAR), ''), coalesce(CAST(start_time AS VARCHAR), '')) AS row_key FROM operates WHERE length(start_time) > 100
  UNION ALL
  SELECT 'operates' AS table_name, 'width:finish_time' AS rule, concat_ws('|', coalesce(CAST(person_id AS VARCHAR), ''), coalesce(CAST(cash_register_id AS VARCHAR), ''), coalesce(CAST(start_time AS VARCHAR), '')) AS row_key FROM operates WHERE length(finish_time) > 100
)
