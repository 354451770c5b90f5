WITH live AS (
  SELECT order_id, customer_id, order_date, status FROM book_orders
  WHERE status IS NOT NULL AND lower(trim(status)) <> 'cancelled'
), items AS (
  SELECT DISTINCT order_item_id, order_id, book_id, quantity, unit_price FROM order_items
), sales AS (
  SELECT l.order_id, l.customer_id, l.order_date, i.order_item_id, i.book_id, i.quantity, i.unit_price,
         i.quantity * i.unit_price AS line_total
  FROM live l JOIN items i ON l.order_id = i.order_id
), m AS (
  SELECT strftime(order_date, '%Y-%m') AS month, year(order_date) * 12 + month(order_date) - 1 AS idx, sum(line_total) AS r
  FROM sales GROUP BY 1, 2)
SELECT m.month, CAST(m.r AS DECIMAL(18,2)) AS revenue, CAST(m.r - p.r AS DECIMAL(18,2)) AS mom_change,
  CAST(CAST((20000 * abs(CAST((m.r - p.r) * 100 AS HUGEINT)) + abs(CAST((p.r) * 100 AS HUGEINT))) // NULLIF(2 * abs(CAST((p.r) * 100 AS HUGEINT)), 0) * sign(CAST((m.r - p.r) * 100 AS HUGEINT)) * sign(CAST((p.r) * 100 AS HUGEINT)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(12,2)) AS mom_growth_pct
FROM m LEFT JOIN m p ON p.idx = m.idx - 1
