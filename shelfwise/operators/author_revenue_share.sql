WITH live AS (
  SELECT order_id, customer_id, order_date, status FROM book_orders
  WHERE status IS NOT NULL AND lower(trim(status)) <> 'cancelled'
), items AS (
  SELECT DISTINCT order_item_id, order_id, book_id, quantity, unit_price FROM order_items
), sales AS (
  SELECT l.order_id, l.customer_id, l.order_date, i.order_item_id, i.book_id, i.quantity, i.unit_price,
         i.quantity * i.unit_price AS line_total
  FROM live l JOIN items i ON l.order_id = i.order_id
), per_book AS (SELECT book_id, sum(line_total) AS r FROM sales GROUP BY book_id),
links AS (SELECT DISTINCT book_id, author_id FROM book_authors),
per_author AS (SELECT a.author_id, a.author_name, sum(p.r) AS r FROM per_book p JOIN links l ON l.book_id = p.book_id
  JOIN authors a ON a.author_id = l.author_id GROUP BY a.author_id, a.author_name)
SELECT author_id, author_name, CAST(r AS DECIMAL(18,2)) AS revenue, CAST(CAST((20000 * abs(CAST((r) * 100 AS HUGEINT)) + abs(CAST(((SELECT sum(r) FROM per_author)) * 100 AS HUGEINT))) // NULLIF(2 * abs(CAST(((SELECT sum(r) FROM per_author)) * 100 AS HUGEINT)), 0) * sign(CAST((r) * 100 AS HUGEINT)) * sign(CAST(((SELECT sum(r) FROM per_author)) * 100 AS HUGEINT)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(7,2)) AS pct_of_total
FROM per_author ORDER BY r DESC, author_id LIMIT 10
