WITH live AS (
  SELECT order_id, customer_id, order_date, status FROM book_orders
  WHERE status IS NOT NULL AND lower(trim(status)) <> 'cancelled'
), items AS (
  SELECT DISTINCT order_item_id, order_id, book_id, quantity, unit_price FROM order_items
), sales AS (
  SELECT l.order_id, l.customer_id, l.order_date, i.order_item_id, i.book_id, i.quantity, i.unit_price,
         i.quantity * i.unit_price AS line_total
  FROM live l JOIN items i ON l.order_id = i.order_id
), totals AS (SELECT order_id, sum(line_total) AS t FROM sales GROUP BY order_id)
SELECT CAST(CAST((2 * abs(CAST((sum(t)) * 100 AS HUGEINT)) + (count(t))) // NULLIF(2 * (count(t)), 0) * sign(CAST((sum(t)) * 100 AS HUGEINT)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) AS avg_order_value FROM totals
