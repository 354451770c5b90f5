WITH live AS (
  SELECT order_id, customer_id, order_date, status FROM book_orders
  WHERE status IS NOT NULL AND lower(trim(status)) <> 'cancelled'
), items AS (
  SELECT DISTINCT order_item_id, order_id, book_id, quantity, unit_price FROM order_items
), sales AS (
  SELECT l.order_id, l.customer_id, l.order_date, i.order_item_id, i.book_id, i.quantity, i.unit_price,
         i.quantity * i.unit_price AS line_total
  FROM live l JOIN items i ON l.order_id = i.order_id
), d AS (SELECT CAST(order_date AS DATE) AS order_date, count(*) AS daily_orders FROM live GROUP BY 1)
SELECT order_date, daily_orders,
  CAST(CAST((200 * abs(CAST(sum(daily_orders) OVER w AS HUGEINT)) + (count(*) OVER w)) // NULLIF(2 * (count(*) OVER w), 0) * sign(sum(daily_orders) OVER w) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(10,2)) AS moving_avg_7day
FROM d WINDOW w AS (ORDER BY order_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
