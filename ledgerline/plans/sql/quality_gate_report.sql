SELECT count(*)::BIGINT AS fact_rows,
       count(*) FILTER (WHERE country IS NULL OR customer_tier IS NULL OR email IS NULL)::BIGINT AS missing_customer_info,
       count(*) FILTER (WHERE net_amount IS NULL)::BIGINT AS null_net_amount,
       count(*) FILTER (WHERE net_amount < 0)::BIGINT AS negative_net_amount,
       (count(*) FILTER (WHERE country IS NULL OR customer_tier IS NULL OR email IS NULL) = 0
        AND count(*) FILTER (WHERE net_amount IS NULL) = 0 AND count(*) FILTER (WHERE net_amount < 0) = 0) AS passed
FROM fact
