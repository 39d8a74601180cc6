SELECT * FROM order_view
