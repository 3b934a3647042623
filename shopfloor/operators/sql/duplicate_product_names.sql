SELECT name, COUNT(DISTINCT id) AS product_count, MIN(id) AS lowest_id
FROM (SELECT DISTINCT id, name FROM product WHERE name IS NOT NULL AND name <> '')
GROUP BY name
HAVING COUNT(DISTINCT id) >= 2
