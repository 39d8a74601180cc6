SELECT v.customer_id, v.country, v.customer_tier,
       round(sum(r.refund_amount), 2)::DECIMAL(18,2) AS total_refund_amount, count(*)::BIGINT AS refund_count
FROM clean_returns r JOIN order_view v USING (order_id)
GROUP BY ALL
ORDER BY total_refund_amount DESC NULLS LAST, customer_id ASC
LIMIT 10
