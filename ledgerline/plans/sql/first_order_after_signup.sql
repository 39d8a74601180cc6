SELECT customer_id, min(signup_date) AS signup_date, min(order_date) AS first_order_date,
       (min(order_date) - min(signup_date))::INTEGER AS days_to_first_order
FROM order_view WHERE customer_id IS NOT NULL GROUP BY 1
