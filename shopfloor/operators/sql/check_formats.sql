SELECT DISTINCT * FROM (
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
)
