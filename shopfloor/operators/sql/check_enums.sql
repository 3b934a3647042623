SELECT DISTINCT * FROM (
  SELECT 'person' AS table_name, 'enum:type' AS rule, concat_ws('|', coalesce(CAST(id AS VARCHAR), '')) AS row_key FROM person WHERE NOT (type IS NULL OR CAST(type AS VARCHAR) = '') AND type NOT IN ('customer', 'employee')
  UNION ALL
  SELECT 'invoice' AS table_name, 'enum:type' AS rule, concat_ws('|', coalesce(CAST(id AS VARCHAR), '')) AS row_key FROM invoice WHERE NOT (type IS NULL OR CAST(type AS VARCHAR) = '') AND type NOT IN ('order', 'sale')
)
