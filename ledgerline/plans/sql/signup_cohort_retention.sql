x AS (
  SELECT customer_id, date_trunc('month', signup_date)::DATE AS cohort_month,
         ((year(order_date) * 12 + month(order_date)) - (year(signup_date) * 12 + month(signup_date)))::INTEGER AS month_offset
  FROM order_view WHERE signup_date IS NOT NULL AND order_date IS NOT NULL
),
a AS (SELECT cohort_month, month_offset, count(DISTINCT customer_id)::BIGINT AS active_customers FROM x GROUP BY ALL),
c AS (SELECT cohort_month, count(DISTINCT customer_id)::BIGINT AS cohort_buyers FROM x GROUP BY ALL)
SELECT a.cohort_month, a.month_offset, a.active_customers, c.cohort_buyers,
       ((2 * a.active_customers * 1000000 + c.cohort_buyers) // (2 * c.cohort_buyers))::DOUBLE / 1000000 AS retention
FROM a JOIN c USING (cohort_month)
