WITH live AS (
  SELECT customer_id, order_date FROM book_orders
  WHERE status IS NOT NULL AND lower(trim(status)) <> 'cancelled'
), active AS (
  SELECT DISTINCT customer_id, strftime(order_date, '%Y-%m') AS month,
         year(order_date) * 12 + month(order_date) AS m
  FROM live
), firsts AS (
  SELECT customer_id, min(m) AS first_m, arg_min(month, m) AS cohort_month FROM active GROUP BY customer_id
), counts AS (
  SELECT f.cohort_month, CAST(a.m - f.first_m AS INTEGER) AS months_since, count(*) AS active_customers
  FROM active a JOIN firsts f USING (customer_id)
  GROUP BY 1, 2
), sizes AS (
  SELECT cohort_month, active_customers AS cohort_size FROM counts WHERE months_since = 0
)
SELECT c.cohort_month, c.months_since, s.cohort_size, c.active_customers,
       CAST(CAST((2 * 100 * 100 * CAST(c.active_customers AS HUGEINT) + (s.cohort_size)) // NULLIF(2 * (s.cohort_size), 0) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(7,2)) AS retention_pct
FROM counts c JOIN sizes s USING (cohort_month)
ORDER BY c.cohort_month, c.months_since
