WITH live AS (
  SELECT order_id, customer_id, order_date, status FROM book_orders
  WHERE status IS NOT NULL AND lower(trim(status)) <> 'cancelled'
), items AS (
  SELECT DISTINCT order_item_id, order_id, book_id, quantity, unit_price FROM order_items
), sales AS (
  SELECT l.order_id, l.customer_id, l.order_date, i.order_item_id, i.book_id, i.quantity, i.unit_price,
         i.quantity * i.unit_price AS line_total
  FROM live l JOIN items i ON l.order_id = i.order_id
), ot AS (SELECT order_id, customer_id, order_date, sum(line_total) AS v FROM sales GROUP BY 1, 2, 3),
sp AS (SELECT customer_id, count(*) AS n, sum(v) AS s, min(order_date) AS f, max(order_date) AS l FROM ot GROUP BY 1),
b AS (SELECT c.customer_id, c.first_name || ' ' || c.last_name AS customer_name, sp.* EXCLUDE (customer_id) FROM sp JOIN customers c ON c.customer_id = sp.customer_id)
SELECT customer_id, customer_name, n AS total_orders, CAST(s AS DECIMAL(18,2)) AS lifetime_value, f AS first_order, l AS last_order,
  CAST(rank() OVER (ORDER BY s DESC) AS INTEGER) AS value_rank,
  CAST(ntile(10) OVER (ORDER BY s DESC, customer_id) AS INTEGER) AS value_decile,
  CAST(sum(s) OVER (ORDER BY s DESC, customer_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(22,2)) AS cumulative_ltv,
  CAST(CAST((20000 * abs(CAST((s) * 100 AS HUGEINT)) + abs(CAST((sum(s) OVER ()) * 100 AS HUGEINT))) // NULLIF(2 * abs(CAST((sum(s) OVER ()) * 100 AS HUGEINT)), 0) * sign(CAST((s) * 100 AS HUGEINT)) * sign(CAST((sum(s) OVER ()) * 100 AS HUGEINT)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(7,2)) AS pct_of_total_revenue
FROM b
