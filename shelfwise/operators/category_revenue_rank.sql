WITH live AS (
  SELECT order_id, customer_id, order_date, status FROM book_orders
  WHERE status IS NOT NULL AND lower(trim(status)) <> 'cancelled'
), items AS (
  SELECT DISTINCT order_item_id, order_id, book_id, quantity, unit_price FROM order_items
), sales AS (
  SELECT l.order_id, l.customer_id, l.order_date, i.order_item_id, i.book_id, i.quantity, i.unit_price,
         i.quantity * i.unit_price AS line_total
  FROM live l JOIN items i ON l.order_id = i.order_id
), pb AS (SELECT book_id, sum(line_total) AS r FROM sales GROUP BY book_id),
links AS (SELECT DISTINCT book_id, category_id FROM book_categories)
SELECT c.category_name, b.book_id, b.title, CAST(pb.r AS DECIMAL(18,2)) AS revenue,
  CAST(rank() OVER (PARTITION BY c.category_id ORDER BY pb.r DESC) AS INTEGER) AS revenue_rank
FROM pb JOIN books b ON b.book_id = pb.book_id JOIN links l ON l.book_id = pb.book_id JOIN categories c ON c.category_id = l.category_id
