WITH stored AS (
  SELECT 'product' AS table_name, 'size' AS column_name, CAST(id AS VARCHAR) AS row_key, size AS old_value, '[0-9]{1,10}x[0-9]{1,10}x[0-9]{1,10}(mm|cm|dm|m)' AS rule FROM product
  UNION ALL SELECT 'person', 'contact', CAST(id AS VARCHAR), contact, '\+[0-9]{12}' FROM person
  UNION ALL SELECT 'person', 'email', CAST(id AS VARCHAR), email, '[A-Za-z0-9._%+-]+@gmail(?s:.)com' FROM person
  UNION ALL SELECT 'person', 'salary', CAST(id AS VARCHAR), salary, '[0-9]+\.[0-9]{2}€' FROM person
  UNION ALL SELECT 'person', 'type', CAST(id AS VARCHAR), type, 'customer|employee' FROM person
  UNION ALL SELECT 'invoice', 'type', CAST(id AS VARCHAR), type, 'order|sale' FROM invoice
  UNION ALL SELECT 'operates', c, concat_ws('|', coalesce(CAST(person_id AS VARCHAR), ''), coalesce(CAST(cash_register_id AS VARCHAR), ''), coalesce(start_time, '')),
    CASE c WHEN 'start_time' THEN start_time ELSE finish_time END, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z'
    FROM operates, (VALUES ('start_time'), ('finish_time')) AS times(c)
), broken AS (
  SELECT DISTINCT *, '[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]' AS space
  FROM stored WHERE old_value <> '' AND NOT regexp_full_match(old_value, rule)
), shaped AS (
  SELECT *, CASE WHEN table_name = 'operates' THEN regexp_replace(old_value, '^' || space || '+|' || space || '+$', '', 'g')
    ELSE translate(regexp_replace(old_value, space, '', 'g'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') END AS v
  FROM broken
), spelled AS (
  SELECT *, CASE column_name
    WHEN 'contact' THEN regexp_replace(v, '^00', '+')
    WHEN 'salary' THEN regexp_replace(replace(v, ',', '.'), 'eur$', '€')
    WHEN 'start_time' THEN CASE WHEN len(regexp_extract_all(v, space)) = 1 THEN regexp_replace(v, space, 'T') ELSE v END
    WHEN 'finish_time' THEN CASE WHEN len(regexp_extract_all(v, space)) = 1 THEN regexp_replace(v, space, 'T') ELSE v END
    ELSE v END AS w
  FROM shaped
), mended AS (
  SELECT *, CASE WHEN table_name = 'operates' AND NOT ends_with(w, 'Z') THEN w || 'Z'
    WHEN column_name = 'salary' AND NOT contains(w, '.') THEN regexp_replace(w, '€$', '.00€') ELSE w END AS new_value
  FROM spelled
)
SELECT table_name, column_name, row_key, old_value, CASE WHEN regexp_full_match(new_value, rule) THEN new_value END AS new_value FROM mended
