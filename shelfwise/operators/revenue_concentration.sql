WITH live AS (
  SELECT order_id, customer_id, order_date, status FROM book_orders
  WHERE status IS NOT NULL AND lower(trim(status)) <> 'cancelled'
), items AS (
  SELECT DISTINCT order_item_id, order_id, book_id, quantity, unit_price FROM order_items
), sales AS (
  SELECT l.order_id, l.customer_id, l.order_date, i.order_item_id, i.book_id, i.quantity, i.unit_price,
         i.quantity * i.unit_price AS line_total
  FROM live l JOIN items i ON l.order_id = i.order_id
), pb AS (SELECT s.book_id, sum(s.line_total) AS r FROM sales s JOIN books b ON b.book_id = s.book_id GROUP BY 1),
top AS (SELECT sum(r) AS t FROM (SELECT r FROM pb ORDER BY r DESC, book_id LIMIT 10))
SELECT CAST(top.t AS DECIMAL(18,2)) AS top_revenue, CAST(CAST((20000 * abs(CAST((top.t) * 100 AS HUGEINT)) + abs(CAST(((SELECT sum(r) FROM pb)) * 100 AS HUGEINT))) // NULLIF(2 * abs(CAST(((SELECT sum(r) FROM pb)) * 100 AS HUGEINT)), 0) * sign(CAST((top.t) * 100 AS HUGEINT)) * sign(CAST(((SELECT sum(r) FROM pb)) * 100 AS HUGEINT)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(7,2)) AS revenue_pct,
  CAST(CAST((2 * 100 * 10000 * CAST(10 AS HUGEINT) + ((SELECT count(*) FROM books))) // NULLIF(2 * ((SELECT count(*) FROM books)), 0) AS DECIMAL(38,0)) * 0.0001 AS DECIMAL(9,4)) AS catalog_pct FROM top
