-- Shared table definitions of the commerce model, written independently in
-- DuckDB SQL from the table rules: validation flags per feed row, accepted
-- and clean tables, the joined item rows, the fact and the order view.
-- Query files append their own common table expressions and final SELECT.
o_flag AS (
  SELECT *,
    list_filter([
      CASE WHEN order_id IS NULL OR trim(order_id) = '' THEN 'missing_required_order_id' END,
      CASE WHEN customer_id IS NULL OR trim(customer_id) = '' THEN 'missing_required_customer_id' END,
      CASE WHEN NOT (order_date IS NULL OR trim(order_date) = '')
            AND (CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(order_date, '%Y-%m-%d')
                      WHEN regexp_full_match(order_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_strptime(order_date, '%d/%m/%Y') END) IS NULL
           THEN 'invalid_order_date' END,
      CASE WHEN NOT (total_amount IS NULL OR trim(total_amount) = '')
            AND NOT coalesce(regexp_full_match(trim(total_amount), '[+-]?[0-9]+([.][0-9]+)?') AND try_cast(trim(total_amount) AS DECIMAL(18,2)) IS NOT NULL, false)
           THEN 'invalid_numeric_total_amount' END,
      CASE WHEN NOT (discount_pct IS NULL OR trim(discount_pct) = '')
            AND NOT coalesce(regexp_full_match(trim(discount_pct), '[+-]?[0-9]+([.][0-9]+)?') AND try_cast(trim(discount_pct) AS DECIMAL(7,4)) IS NOT NULL, false)
           THEN 'invalid_numeric_discount_pct' END,
      CASE WHEN total_amount IS NULL OR trim(total_amount) = '' THEN 'missing_total_amount' END
    ], lambda x: x IS NOT NULL) AS reasons
  FROM order_feed
),
l_flag AS (
  SELECT *,
    list_filter([
      CASE WHEN item_id IS NULL OR trim(item_id) = '' THEN 'missing_required_item_id' END,
      CASE WHEN order_id IS NULL OR trim(order_id) = '' THEN 'missing_required_order_id' END,
      CASE WHEN NOT (quantity IS NULL OR trim(quantity) = '')
            AND NOT coalesce(regexp_full_match(trim(quantity), '[+-]?[0-9]+([.]0+)?')
                 AND try_cast(regexp_replace(trim(quantity), '[.]0+$', '') AS INTEGER) IS NOT NULL, false)
           THEN 'invalid_numeric_quantity' END,
      CASE WHEN NOT (unit_price IS NULL OR trim(unit_price) = '')
            AND NOT coalesce(regexp_full_match(trim(unit_price), '[+-]?[0-9]+([.][0-9]+)?') AND try_cast(trim(unit_price) AS DECIMAL(18,2)) IS NOT NULL, false)
           THEN 'invalid_numeric_unit_price' END
    ], lambda x: x IS NOT NULL) AS reasons
  FROM order_line_feed
),
c_flag AS (
  SELECT *,
    list_filter([
      CASE WHEN customer_id IS NULL OR trim(customer_id) = '' THEN 'missing_required_customer_id' END,
      CASE WHEN NOT (signup_date IS NULL OR trim(signup_date) = '')
            AND (CASE WHEN regexp_full_match(signup_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(signup_date, '%Y-%m-%d')
                      WHEN regexp_full_match(signup_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_strptime(signup_date, '%d/%m/%Y') END) IS NULL
           THEN 'invalid_signup_date' END
    ], lambda x: x IS NOT NULL) AS reasons
  FROM customer_feed
),
r_flag AS (
  SELECT *,
    list_filter([
      CASE WHEN return_id IS NULL OR trim(return_id) = '' THEN 'missing_required_return_id' END,
      CASE WHEN order_id IS NULL OR trim(order_id) = '' THEN 'missing_required_order_id' END,
      CASE WHEN NOT (return_date IS NULL OR trim(return_date) = '')
            AND (CASE WHEN regexp_full_match(return_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(return_date, '%Y-%m-%d')
                      WHEN regexp_full_match(return_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_strptime(return_date, '%d/%m/%Y') END) IS NULL
           THEN 'invalid_return_date' END,
      CASE WHEN NOT (refund_amount IS NULL OR trim(refund_amount) = '')
            AND NOT coalesce(regexp_full_match(trim(refund_amount), '[+-]?[0-9]+([.][0-9]+)?') AND try_cast(trim(refund_amount) AS DECIMAL(18,2)) IS NOT NULL, false)
           THEN 'invalid_numeric_refund_amount' END
    ], lambda x: x IS NOT NULL) AS reasons
  FROM return_feed
),
o_typed AS (
  SELECT order_id, customer_id, order_date, status,
         CASE WHEN regexp_full_match(trim(total_amount), '[+-]?[0-9]+([.][0-9]+)?') THEN try_cast(trim(total_amount) AS DECIMAL(18,2)) END AS total_amount,
         CASE WHEN regexp_full_match(trim(discount_pct), '[+-]?[0-9]+([.][0-9]+)?') THEN try_cast(trim(discount_pct) AS DECIMAL(7,4)) END AS discount_pct,
         source_file, source_line, loaded_at
  FROM o_flag WHERE len(reasons) = 0
),
l_typed AS (
  SELECT item_id, order_id, product_id,
         CASE WHEN regexp_full_match(trim(quantity), '[+-]?[0-9]+([.]0+)?') THEN try_cast(regexp_replace(trim(quantity), '[.]0+$', '') AS INTEGER) END AS quantity,
         CASE WHEN regexp_full_match(trim(unit_price), '[+-]?[0-9]+([.][0-9]+)?') THEN try_cast(trim(unit_price) AS DECIMAL(18,2)) END AS unit_price,
         category, source_file, source_line, loaded_at
  FROM l_flag WHERE len(reasons) = 0
),
c_typed AS (
  SELECT customer_id, signup_date, country, customer_tier, email, source_file, source_line, loaded_at
  FROM c_flag WHERE len(reasons) = 0
),
r_typed AS (
  SELECT return_id, order_id, return_date, reason,
         CASE WHEN regexp_full_match(trim(refund_amount), '[+-]?[0-9]+([.][0-9]+)?') THEN try_cast(trim(refund_amount) AS DECIMAL(18,2)) END AS refund_amount,
         source_file, source_line, loaded_at
  FROM r_flag WHERE len(reasons) = 0
),
clean_orders AS (
  SELECT order_id, customer_id,
         (CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(order_date, '%Y-%m-%d')
               WHEN regexp_full_match(order_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_strptime(order_date, '%d/%m/%Y') END)::DATE AS order_date,
         status, total_amount, coalesce(discount_pct, 0::DECIMAL(7,4)) AS discount_pct,
         total_amount < 0 AS is_negative_amount
  FROM (SELECT DISTINCT order_id, customer_id, order_date, status, total_amount, discount_pct FROM o_typed)
),
clean_order_lines AS (
  SELECT item_id, order_id, product_id, quantity, unit_price, coalesce(lower(trim(category)), 'unknown') AS category
  FROM (SELECT DISTINCT item_id, order_id, product_id, quantity, unit_price, category FROM l_typed)
),
clean_customers AS (
  SELECT customer_id,
         (CASE WHEN regexp_full_match(signup_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(signup_date, '%Y-%m-%d')
               WHEN regexp_full_match(signup_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_strptime(signup_date, '%d/%m/%Y') END)::DATE AS signup_date,
         country, lower(trim(customer_tier)) AS customer_tier, email
  FROM (SELECT DISTINCT customer_id, signup_date, country, customer_tier, email FROM c_typed)
),
clean_returns AS (
  SELECT return_id, order_id,
         (CASE WHEN regexp_full_match(return_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(return_date, '%Y-%m-%d')
               WHEN regexp_full_match(return_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_strptime(return_date, '%d/%m/%Y') END)::DATE AS return_date,
         reason, refund_amount
  FROM (SELECT DISTINCT return_id, order_id, return_date, reason, refund_amount FROM r_typed)
),
enriched_orders AS (
  SELECT o.order_id, o.customer_id, o.order_date, o.status, o.total_amount, o.discount_pct, o.is_negative_amount,
         c.country, c.customer_tier, c.signup_date, c.email,
         round(o.total_amount * (100 - o.discount_pct) * 0.01, 2)::DECIMAL(18,2) AS net_amount,
         year(o.order_date)::INTEGER AS order_year, month(o.order_date)::INTEGER AS order_month
  FROM clean_orders o LEFT JOIN clean_customers c ON o.customer_id = c.customer_id
),
joined_items AS (
  SELECT e.order_id, e.customer_id, e.order_date, e.order_year, e.order_month, e.status, e.total_amount, e.discount_pct,
         e.net_amount, e.is_negative_amount, e.country, e.customer_tier, e.signup_date, e.email,
         l.item_id, l.product_id, l.quantity, l.unit_price,
         round(l.quantity * l.unit_price, 2)::DECIMAL(18,2) AS line_item_amount, l.category
  FROM enriched_orders e JOIN clean_order_lines l ON e.order_id = l.order_id
),
fact AS (SELECT * FROM joined_items WHERE net_amount >= 0),
negative_net AS (SELECT * FROM joined_items WHERE net_amount < 0 OR net_amount IS NULL),
order_view AS (
  SELECT order_id, customer_id, order_date, order_year, order_month, status, total_amount, discount_pct, net_amount,
         is_negative_amount, country, customer_tier, signup_date, email
  FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY
        customer_id ASC NULLS FIRST, order_date ASC NULLS FIRST, order_year ASC NULLS FIRST, order_month ASC NULLS FIRST,
        status ASC NULLS FIRST, total_amount ASC NULLS FIRST, discount_pct ASC NULLS FIRST, net_amount ASC NULLS FIRST,
        is_negative_amount ASC NULLS FIRST, country ASC NULLS FIRST, customer_tier ASC NULLS FIRST,
        signup_date ASC NULLS FIRST, email ASC NULLS FIRST) AS rn
    FROM fact
  ) WHERE rn = 1
)
