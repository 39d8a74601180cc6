n AS (
  SELECT customer_id,
         (CASE WHEN regexp_full_match(signup_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(signup_date, '%Y-%m-%d')
               WHEN regexp_full_match(signup_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_strptime(signup_date, '%d/%m/%Y') END)::DATE AS signup_date,
         country, lower(trim(customer_tier)) AS customer_tier, email, loaded_at, source_file, source_line
  FROM c_typed
),
p AS (
  SELECT *, lag(struct_pack(s := signup_date, c := country, t := customer_tier, e := email)) OVER w AS prev,
         row_number() OVER w AS rn
  FROM n WINDOW w AS (PARTITION BY customer_id ORDER BY loaded_at, source_file, source_line)
),
opened AS (
  SELECT * FROM p
  WHERE rn = 1 OR prev.s IS DISTINCT FROM signup_date OR prev.c IS DISTINCT FROM country
     OR prev.t IS DISTINCT FROM customer_tier OR prev.e IS DISTINCT FROM email
)
SELECT customer_id, (row_number() OVER w)::INTEGER AS version, signup_date, country, customer_tier, email,
       loaded_at AS valid_from, lead(loaded_at) OVER w AS valid_to, lead(loaded_at) OVER w IS NULL AS is_current
FROM opened WINDOW w AS (PARTITION BY customer_id ORDER BY loaded_at, source_file, source_line)
