b AS (
  SELECT CASE WHEN discount_pct = 0 THEN 'none' WHEN discount_pct > 0 AND discount_pct <= 10 THEN 'up_to_10'
              WHEN discount_pct <= 25 THEN 'up_to_25' ELSE 'over_25' END AS band, total_amount, net_amount
  FROM order_view
)
SELECT band, count(*)::BIGINT AS orders, round(sum(total_amount), 2)::DECIMAL(18,2) AS gross, round(sum(net_amount), 2)::DECIMAL(18,2) AS net,
       (round(sum(total_amount), 2) - round(sum(net_amount), 2))::DECIMAL(18,2) AS discount_given
FROM b GROUP BY 1
