SELECT a.customer_id, a.order_id, a.order_date,
       (SELECT count(*) FROM order_view b
         WHERE b.customer_id IS NOT DISTINCT FROM a.customer_id
           AND ((a.order_date IS NULL AND b.order_date IS NULL)
                OR (b.order_date BETWEEN a.order_date - 7 AND a.order_date)))::BIGINT AS rolling_7_day_order_count
FROM order_view a
