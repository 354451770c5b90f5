WITH months AS (
  SELECT CAST(m AS TIMESTAMP) AS m, CAST(m + INTERVAL 1 MONTH AS TIMESTAMP) AS e FROM (
    SELECT unnest(generate_series(date_trunc('month', min(order_date)), max(order_date), INTERVAL 1 MONTH)) AS m
    FROM book_orders)
), live AS (
  SELECT DISTINCT * FROM book_orders WHERE status IS NOT NULL AND lower(trim(status)) <> 'cancelled'
), total AS (
  SELECT order_id, sum(quantity * unit_price) AS v FROM (SELECT DISTINCT * FROM order_items) GROUP BY order_id
), bought AS (SELECT l.*, v FROM live l LEFT JOIN total USING (order_id)
), sales AS (
  SELECT date_trunc('month', order_date) AS m, sum(v) AS revenue, count(v) AS n FROM bought GROUP BY 1
), paid AS (
  SELECT date_trunc('month', payment_date) AS m, count(*) AS n,
    count(*) FILTER (WHERE payment_method <> 'Cash on Delivery') AS prepaid
  FROM (SELECT DISTINCT * FROM payments) GROUP BY 1
), people AS (
  SELECT m, c.customer_id, count(order_id) AS orders, sum(v) AS spend
  FROM months JOIN (SELECT DISTINCT * FROM customers) c ON c.created_at IS NULL OR c.created_at < e
  LEFT JOIN bought b ON b.customer_id = c.customer_id AND b.order_date < e GROUP BY ALL
), activity AS (
  SELECT m, count(*) AS registered, count(*) FILTER (WHERE orders > 0) AS active,
    count(*) FILTER (WHERE orders > 1) AS repeat, count(*) FILTER (WHERE spend >= 10000) AS high_value
  FROM people GROUP BY m
), waiting AS (
  SELECT m, count(*) FILTER (WHERE last_status IS NULL OR last_status IN ('pending', 'processing')) AS n FROM (
    SELECT m, o.order_id, arg_max(coalesce(lower(trim(new_status)), '?'), (changed_at, log_id)) FILTER (WHERE log_id IS NOT NULL) AS last_status
    FROM months JOIN (SELECT DISTINCT order_id, order_date FROM book_orders) o ON o.order_date < e
    LEFT JOIN order_status_log g ON g.order_id = o.order_id AND g.changed_at < e GROUP BY ALL) GROUP BY m
)
SELECT strftime(months.m, '%Y-%m') AS month, CAST(coalesce(revenue, 0) AS DECIMAL(18,2)) AS revenue,
  CAST(CAST((2 * CAST(revenue * 100 AS HUGEINT) + s.n) // (2 * s.n) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) AS avg_order_value,
  CAST(CAST((20000 * prepaid + p.n) // (2 * p.n) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(5,2)) AS prepaid_pct,
  CAST(CAST((20000 * active + registered) // (2 * registered) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(5,2)) AS active_pct,
  CAST(CASE WHEN active > 0 THEN CAST((20000 * repeat + active) // (2 * active) AS DECIMAL(38,0)) * 0.01 END AS DECIMAL(5,2)) AS repeat_pct,
  coalesce(high_value, 0) AS high_value_customers, coalesce(w.n, 0) AS open_orders
FROM months LEFT JOIN sales s ON s.m = months.m LEFT JOIN paid p ON p.m = months.m
LEFT JOIN activity a ON a.m = months.m LEFT JOIN waiting w ON w.m = months.m
