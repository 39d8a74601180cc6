SELECT customer_id, max(order_date) AS last_order_date, (DATE '2025-01-01' - max(order_date))::INTEGER AS recency_days,
       count(*)::BIGINT AS frequency, round(sum(net_amount), 2)::DECIMAL(18,2) AS monetary
FROM order_view GROUP BY 1
