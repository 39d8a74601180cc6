SELECT * FROM fact WHERE order_year = 2024 AND order_month = 11
