WITH live AS (
  SELECT order_id, customer_id, order_date, status FROM book_orders
  WHERE status IS NOT NULL AND lower(trim(status)) <> 'cancelled'
), items AS (
  SELECT DISTINCT order_item_id, order_id, book_id, quantity, unit_price FROM order_items
), sales AS (
  SELECT l.order_id, l.customer_id, l.order_date, i.order_item_id, i.book_id, i.quantity, i.unit_price,
         i.quantity * i.unit_price AS line_total
  FROM live l JOIN items i ON l.order_id = i.order_id
), d AS (SELECT CAST(order_date AS DATE) AS order_date, sum(line_total) AS r FROM sales GROUP BY 1)
SELECT order_date, CAST(r AS DECIMAL(18,2)) AS daily_revenue,
  CAST(sum(r) OVER (ORDER BY order_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(22,2)) AS cumulative_revenue FROM d
