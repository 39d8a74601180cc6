SELECT r.return_id, r.order_id, v.customer_id, r.refund_amount, v.net_amount, true AS refund_exceeds_order, r.reason, r.return_date
FROM clean_returns r JOIN order_view v USING (order_id)
WHERE r.refund_amount > v.net_amount
