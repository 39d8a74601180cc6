lifetime AS (
  SELECT country, customer_id, customer_tier, round(sum(net_amount), 2)::DECIMAL(18,2) AS lifetime_net_spend
  FROM order_view GROUP BY ALL
)
SELECT country, customer_id, customer_tier, lifetime_net_spend,
       dense_rank() OVER (PARTITION BY country ORDER BY lifetime_net_spend DESC NULLS LAST, customer_id ASC NULLS FIRST)::INTEGER AS country_rank
FROM lifetime
