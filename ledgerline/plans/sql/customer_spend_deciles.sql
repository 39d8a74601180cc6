s AS (SELECT customer_id, round(sum(net_amount), 2)::DECIMAL(18,2) AS net_spend FROM order_view WHERE customer_id IS NOT NULL GROUP BY 1),
r AS (SELECT *, row_number() OVER (ORDER BY net_spend DESC NULLS LAST, customer_id ASC) AS p, count(*) OVER () AS n FROM s)
SELECT customer_id, net_spend, ((10 * p + n - 1) // n)::INTEGER AS spend_decile FROM r
