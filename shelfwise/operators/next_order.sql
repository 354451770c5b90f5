WITH live AS (
  SELECT order_id, customer_id, order_date, status FROM book_orders
  WHERE status IS NOT NULL AND lower(trim(status)) <> 'cancelled'
), items AS (
  SELECT DISTINCT order_item_id, order_id, book_id, quantity, unit_price FROM order_items
), sales AS (
  SELECT l.order_id, l.customer_id, l.order_date, i.order_item_id, i.book_id, i.quantity, i.unit_price,
         i.quantity * i.unit_price AS line_total
  FROM live l JOIN items i ON l.order_id = i.order_id
)
SELECT customer_id, order_id, order_date,
  lead(order_date) OVER (PARTITION BY customer_id ORDER BY order_date, order_id) AS next_order_date,
  lead(order_id) OVER (PARTITION BY customer_id ORDER BY order_date, order_id) AS next_order_id
FROM live
