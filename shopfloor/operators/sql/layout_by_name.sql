SELECT DISTINCT id, name, price, weight, size FROM product
