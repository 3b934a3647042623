SELECT store_id, product_id, CAST(SUM(quantity) AS BIGINT) AS on_hand
FROM (SELECT DISTINCT * FROM store_contains)
GROUP BY store_id, product_id
HAVING SUM(quantity) <= 0
