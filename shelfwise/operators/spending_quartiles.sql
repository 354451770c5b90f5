WITH live AS (
  SELECT order_id, customer_id, order_date, status FROM book_orders
  WHERE status IS NOT NULL AND lower(trim(status)) <> 'cancelled'
), items AS (
  SELECT DISTINCT order_item_id, order_id, book_id, quantity, unit_price FROM order_items
), sales AS (
  SELECT l.order_id, l.customer_id, l.order_date, i.order_item_id, i.book_id, i.quantity, i.unit_price,
         i.quantity * i.unit_price AS line_total
  FROM live l JOIN items i ON l.order_id = i.order_id
), sp AS (SELECT s.customer_id, sum(s.line_total) AS s FROM sales s GROUP BY s.customer_id),
b AS (SELECT c.customer_id, c.first_name || ' ' || c.last_name AS customer_name, sp.s FROM sp JOIN customers c ON c.customer_id = sp.customer_id),
q AS (SELECT *, CAST(ntile(4) OVER (ORDER BY s DESC, customer_id) AS INTEGER) AS spending_quartile FROM b)
SELECT customer_id, customer_name, CAST(s AS DECIMAL(18,2)) AS total_spent, spending_quartile,
  CASE spending_quartile WHEN 1 THEN 'Top 25% (Platinum)' WHEN 2 THEN 'Top 50% (Gold)' WHEN 3 THEN 'Top 75% (Silver)' ELSE 'Bottom 25% (Bronze)' END AS tier
FROM q
