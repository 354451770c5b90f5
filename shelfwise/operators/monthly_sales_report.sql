WITH live AS (
  SELECT order_id, customer_id, order_date, status FROM book_orders
  WHERE status IS NOT NULL AND lower(trim(status)) <> 'cancelled'
), items AS (
  SELECT DISTINCT order_item_id, order_id, book_id, quantity, unit_price FROM order_items
), sales AS (
  SELECT l.order_id, l.customer_id, l.order_date, i.order_item_id, i.book_id, i.quantity, i.unit_price,
         i.quantity * i.unit_price AS line_total
  FROM live l JOIN items i ON l.order_id = i.order_id
),
m AS (SELECT CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month FROM range(DATE '2022-01-01', DATE '2025-01-01', INTERVAL 1 MONTH) r(d)),
o AS (SELECT year(order_date) AS y, month(order_date) AS mo, count(*) AS n, count(DISTINCT customer_id) AS c FROM live GROUP BY 1, 2),
s AS (SELECT year(order_date) AS y, month(order_date) AS mo, sum(line_total) AS r, count(line_total) AS np, sum(quantity) AS q FROM sales GROUP BY 1, 2)
SELECT m.year, m.month, coalesce(o.n, 0) AS total_orders, CAST(coalesce(s.r, 0) AS DECIMAL(18,2)) AS total_revenue,
  coalesce(CAST(CAST((2 * abs(CAST((s.r) * 100 AS HUGEINT)) + (s.np)) // NULLIF(2 * (s.np), 0) * sign(CAST((s.r) * 100 AS HUGEINT)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)), CAST(0 AS DECIMAL(18,2))) AS avg_order_value, coalesce(o.c, 0) AS unique_customers,
  CAST(coalesce(s.q, 0) AS BIGINT) AS books_sold
FROM m LEFT JOIN o ON o.y = m.year AND o.mo = m.month LEFT JOIN s ON s.y = m.year AND s.mo = m.month
