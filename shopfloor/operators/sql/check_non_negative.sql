SELECT DISTINCT * FROM (
  SELECT 'product' AS table_name, 'non_negative:price' AS rule, concat_ws('|', coalesce(CAST(id AS VARCHAR), '')) AS row_key FROM product WHERE price < 0
  UNION ALL
  SELECT 'product' AS table_name, 'non_negative:weight' AS rule, concat_ws('|', coalesce(CAST(id AS VARCHAR), '')) AS row_key FROM product WHERE weight < 0
)
