SELECT store_id, product_id, quantity FROM store_contains
