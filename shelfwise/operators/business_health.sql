WITH live AS (
  SELECT order_id, customer_id, order_date, status FROM book_orders
  WHERE status IS NOT NULL AND lower(trim(status)) <> 'cancelled'
), items AS (
  SELECT DISTINCT order_item_id, order_id, book_id, quantity, unit_price FROM order_items
), sales AS (
  SELECT l.order_id, l.customer_id, l.order_date, i.order_item_id, i.book_id, i.quantity, i.unit_price,
         i.quantity * i.unit_price AS line_total
  FROM live l JOIN items i ON l.order_id = i.order_id
), r AS (SELECT DISTINCT * FROM reviews)
SELECT (SELECT count(*) FROM books) AS total_books, (SELECT count(*) FROM customers) AS total_customers,
  (SELECT count(*) FROM live) AS total_orders, (SELECT CAST(sum(line_total) AS DECIMAL(18,2)) FROM sales) AS total_revenue,
  (SELECT count(*) FROM r) AS total_reviews,
  (SELECT CAST(CAST((200 * abs(CAST(sum(rating) AS HUGEINT)) + (count(*))) // NULLIF(2 * (count(*)), 0) * sign(sum(rating)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(10,2)) FROM r) AS avg_review_rating
