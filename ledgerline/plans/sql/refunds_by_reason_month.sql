SELECT date_trunc('month', return_date)::DATE AS return_month,
       CASE WHEN lower(trim(reason)) IS NULL OR lower(trim(reason)) = '' THEN 'unspecified' ELSE lower(trim(reason)) END AS reason_key,
       count(*)::BIGINT AS returns, round(sum(refund_amount), 2)::DECIMAL(18,2) AS refund_total,
       count(*) FILTER (WHERE refund_amount IS NULL)::BIGINT AS null_refunds,
       count(*) FILTER (WHERE refund_amount < 0)::BIGINT AS negative_refunds
FROM clean_returns GROUP BY ALL
