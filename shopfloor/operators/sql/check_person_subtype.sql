SELECT DISTINCT * FROM (
  SELECT 'person' AS table_name, 'person_customer_check' AS rule, concat_ws('|', coalesce(CAST(id AS VARCHAR), '')) AS row_key FROM person WHERE NOT coalesce(((NULLIF(type, '') = 'customer' AND NULLIF(email, '') IS NOT NULL AND NULLIF(password, '') IS NOT NULL) OR (NULLIF(type, '') = 'employee' AND NULLIF(email, '') IS NULL AND NULLIF(password, '') IS NULL)), TRUE)
  UNION ALL
  SELECT 'person' AS table_name, 'person_employee_check' AS rule, concat_ws('|', coalesce(CAST(id AS VARCHAR), '')) AS row_key FROM person WHERE NOT coalesce(((NULLIF(type, '') = 'employee' AND NULLIF(role, '') IS NOT NULL AND NULLIF(salary, '') IS NOT NULL) OR (NULLIF(type, '') = 'customer' AND NULLIF(role, '') IS NULL AND NULLIF(salary, '') IS NULL)), TRUE)
)
