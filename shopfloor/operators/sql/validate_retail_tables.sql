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
  UNION ALL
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
  UNION ALL
  SELECT 'cash_register' AS table_name, 'foreign_key:store_id' AS rule, concat_ws('|', coalesce(CAST(id AS VARCHAR), '')) AS row_key FROM cash_register WHERE store_id IS NOT NULL AND store_id NOT IN (SELECT id FROM store WHERE id IS NOT NULL)
  UNION ALL
  SELECT 'invoice' AS table_name, 'foreign_key:person_id' AS rule, concat_ws('|', coalesce(CAST(id AS VARCHAR), '')) AS row_key FROM invoice WHERE person_id IS NOT NULL AND person_id NOT IN (SELECT id FROM person WHERE id IS NOT NULL)
  UNION ALL
  SELECT 'invoice' AS table_name, 'foreign_key:cash_register_id' AS rule, concat_ws('|', coalesce(CAST(id AS VARCHAR), '')) AS row_key FROM invoice WHERE cash_register_id IS NOT NULL AND cash_register_id NOT IN (SELECT id FROM cash_register WHERE id IS NOT NULL)
  UNION ALL
  SELECT 'stock_contains' AS table_name, 'foreign_key:stock_id' AS rule, concat_ws('|', coalesce(CAST(stock_id AS VARCHAR), ''), coalesce(CAST(product_id AS VARCHAR), '')) AS row_key FROM stock_contains WHERE stock_id IS NOT NULL AND stock_id NOT IN (SELECT id FROM stock WHERE id IS NOT NULL)
  UNION ALL
  SELECT 'stock_contains' AS table_name, 'foreign_key:product_id' AS rule, concat_ws('|', coalesce(CAST(stock_id AS VARCHAR), ''), coalesce(CAST(product_id AS VARCHAR), '')) AS row_key FROM stock_contains WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT id FROM product WHERE id IS NOT NULL)
  UNION ALL
  SELECT 'store_contains' AS table_name, 'foreign_key:store_id' AS rule, concat_ws('|', coalesce(CAST(store_id AS VARCHAR), ''), coalesce(CAST(product_id AS VARCHAR), '')) AS row_key FROM store_contains WHERE store_id IS NOT NULL AND store_id NOT IN (SELECT id FROM store WHERE id IS NOT NULL)
  UNION ALL
  SELECT 'store_contains' AS table_name, 'foreign_key:product_id' AS rule, concat_ws('|', coalesce(CAST(store_id AS VARCHAR), ''), coalesce(CAST(product_id AS VARCHAR), '')) AS row_key FROM store_contains WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT id FROM product WHERE id IS NOT NULL)
  UNION ALL
  SELECT 'invoice_contains' AS table_name, 'foreign_key:invoice_id' AS rule, concat_ws('|', coalesce(CAST(invoice_id AS VARCHAR), ''), coalesce(CAST(product_id AS VARCHAR), '')) AS row_key FROM invoice_contains WHERE invoice_id IS NOT NULL AND invoice_id NOT IN (SELECT id FROM invoice WHERE id IS NOT NULL)
  UNION ALL
  SELECT 'invoice_contains' AS table_name, 'foreign_key:product_id' AS rule, concat_ws('|', coalesce(CAST(invoice_id AS VARCHAR), ''), coalesce(CAST(product_id AS VARCHAR), '')) AS row_key FROM invoice_contains WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT id FROM product WHERE id IS NOT NULL)
  UNION ALL
  SELECT 'operates' AS table_name, 'foreign_key:person_id' AS rule, concat_ws('|', coalesce(CAST(person_id AS VARCHAR), ''), coalesce(CAST(cash_register_id AS VARCHAR), ''), coalesce(CAST(start_time AS VARCHAR), '')) AS row_key FROM operates WHERE person_id IS NOT NULL AND person_id NOT IN (SELECT id FROM person WHERE id IS NOT NULL)
  UNION ALL
  SELECT 'operates' AS table_name, 'foreign_key:cash_register_id' AS rule, concat_ws('|', coalesce(CAST(person_id AS VARCHAR), ''), coalesce(CAST(cash_register_id AS VARCHAR), ''), coalesce(CAST(start_time AS VARCHAR), '')) AS row_key FROM operates WHERE cash_register_id IS NOT NULL AND cash_register_id NOT IN (SELECT id FROM cash_register WHERE id IS NOT NULL)
  UNION ALL
  SELECT 'product' AS table_name, 'non_negative:price' AS rule, concat_ws('|', coalesce(CAST(id AS VARCHAR), '')) AS row_key FROM product WHERE price < 0
  UNION ALL
  SELECT 'product' AS table_name, 'non_negative:weight' AS rule, concat_ws('|', coalesce(CAST(id AS VARCHAR), '')) AS row_key FROM product WHERE weight < 0
  UNION ALL
  SELECT 'product' AS table_name, 'format:size' AS rule, concat_ws('|', coalesce(CAST(id AS VARCHAR), '')) AS row_key FROM product WHERE NOT (size IS NULL OR CAST(size AS VARCHAR) = '') AND NOT regexp_matches(size, '^[0-9]{1,10}x[0-9]{1,10}x[0-9]{1,10}(mm|cm|dm|m)\z')
  UNION ALL
  SELECT 'person' AS table_name, 'format:contact' AS rule, concat_ws('|', coalesce(CAST(id AS VARCHAR), '')) AS row_key FROM person WHERE NOT (contact IS NULL OR CAST(contact AS VARCHAR) = '') AND NOT regexp_matches(contact, '^\+[0-9]{12}\z')
  UNION ALL
  SELECT 'person' AS table_name, 'format:email' AS rule, concat_ws('|', coalesce(CAST(id AS VARCHAR), '')) AS row_key FROM person WHERE NOT (email IS NULL OR CAST(email AS VARCHAR) = '') AND NOT regexp_matches(email, '^[A-Za-z0-9._%+-]+@gmail(?s:.)com\z')
  UNION ALL
  SELECT 'person' AS table_name, 'format:salary' AS rule, concat_ws('|', coalesce(CAST(id AS VARCHAR), '')) AS row_key FROM person WHERE NOT (salary IS NULL OR CAST(salary AS VARCHAR) = '') AND NOT regexp_matches(salary, '^[0-9]+\.[0-9]{2}€\z')
  UNION ALL
  SELECT 'operates' AS table_name, 'format:start_time' AS rule, concat_ws('|', coalesce(CAST(person_id AS VARCHAR), ''), coalesce(CAST(cash_register_id AS VARCHAR), ''), coalesce(CAST(start_time AS VARCHAR), '')) AS row_key FROM operates WHERE NOT (start_time IS NULL OR CAST(start_time AS VARCHAR) = '') AND NOT regexp_matches(start_time, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z\z')
  UNION ALL
  SELECT 'operates' AS table_name, 'format:finish_time' AS rule, concat_ws('|', coalesce(CAST(person_id AS VARCHAR), ''), coalesce(CAST(cash_register_id AS VARCHAR), ''), coalesce(CAST(start_time AS VARCHAR), '')) AS row_key FROM operates WHERE NOT (finish_time IS NULL OR CAST(finish_time AS VARCHAR) = '') AND NOT regexp_matches(finish_time, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z\z')
  UNION ALL
  SELECT 'person' AS table_name, 'enum:type' AS rule, concat_ws('|', coalesce(CAST(id AS VARCHAR), '')) AS row_key FROM person WHERE NOT (type IS NULL OR CAST(type AS VARCHAR) = '') AND type NOT IN ('customer', 'employee')
  UNION ALL
  SELECT 'invoice' AS table_name, 'enum:type' AS rule, concat_ws('|', coalesce(CAST(id AS VARCHAR), '')) AS row_key FROM invoice WHERE NOT (type IS NULL OR CAST(type AS VARCHAR) = '') AND type NOT IN ('order', 'sale')
  UNION ALL
  SELECT 'person' AS table_name, 'person_customer_check' AS rule, concat_ws('|', coalesce(CAST(id AS VARCHAR), '')) AS row_key FROM person WHERE NOT coalesce(((NULLIF(type, '') = 'customer' AND NULLIF(email, '') IS NOT NULL AND NULLIF(password, '') IS NOT NULL) OR (NULLIF(type, '') = 'employee' AND NULLIF(email, '') IS NULL AND NULLIF(password, '') IS NULL)), TRUE)
  UNION ALL
  SELECT 'person' AS table_name, 'person_employee_check' AS rule, concat_ws('|', coalesce(CAST(id AS VARCHAR), '')) AS row_key FROM person WHERE NOT coalesce(((NULLIF(type, '') = 'employee' AND NULLIF(role, '') IS NOT NULL AND NULLIF(salary, '') IS NOT NULL) OR (NULLIF(type, '') = 'customer' AND NULLIF(role, '') IS NULL AND NULLIF(salary, '') IS NULL)), TRUE)
  UNION ALL
  SELECT 'invoice' AS table_name, 'invoice_order_check' AS rule, concat_ws('|', coalesce(CAST(id AS VARCHAR), '')) AS row_key FROM invoice WHERE NOT coalesce(((NULLIF(type, '') = 'order' AND person_id IS NOT NULL AND NULLIF(status, '') IS NOT NULL AND NULLIF(address, '') IS NOT NULL) OR (NULLIF(type, '') = 'sale' AND person_id IS NULL AND NULLIF(status, '') IS NULL AND NULLIF(address, '') IS NULL)), TRUE)
  UNION ALL
  SELECT 'invoice' AS table_name, 'invoice_sale_check' AS rule, concat_ws('|', coalesce(CAST(id AS VARCHAR), '')) AS row_key FROM invoice WHERE NOT coalesce(((NULLIF(type, '') = 'sale' AND cash_register_id IS NOT NULL) OR (NULLIF(type, '') = 'order' AND cash_register_id IS NULL)), TRUE)
  UNION ALL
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
