WITH live AS (
  SELECT order_id, customer_id, order_date, status FROM book_orders
  WHERE status IS NOT NULL AND lower(trim(status)) <> 'cancelled'
), items AS (
  SELECT DISTINCT order_item_id, order_id, book_id, quantity, unit_price FROM order_items
), sales AS (
  SELECT l.order_id, l.customer_id, l.order_date, i.order_item_id, i.book_id, i.quantity, i.unit_price,
         i.quantity * i.unit_price AS line_total
  FROM live l JOIN items i ON l.order_id = i.order_id
), per_book AS (SELECT book_id, sum(quantity) AS q, sum(line_total) AS r FROM sales GROUP BY book_id),
links AS (SELECT DISTINCT book_id, category_id FROM book_categories)
SELECT c.category_name, CAST(sum(p.q) AS BIGINT) AS copies_sold, CAST(sum(p.r) AS DECIMAL(18,2)) AS revenue
FROM per_book p JOIN links l ON l.book_id = p.book_id JOIN categories c ON c.category_id = l.category_id
GROUP BY c.category_id, c.category_name ORDER BY sum(p.r) DESC, c.category_id LIMIT 10
