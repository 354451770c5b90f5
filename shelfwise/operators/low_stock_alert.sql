WITH an AS (SELECT l.book_id, string_agg(DISTINCT a.author_name, ', ' ORDER BY a.author_name) AS authors
  FROM (SELECT DISTINCT book_id, author_id FROM book_authors) l JOIN authors a ON a.author_id = l.author_id GROUP BY l.book_id), items AS (SELECT DISTINCT order_item_id, order_id, book_id, quantity, unit_price FROM order_items),
ls AS (SELECT book_id, count(*) AS n, sum(quantity) AS q FROM items GROUP BY book_id)
SELECT b.book_id, b.title, an.authors, b.stock AS current_stock, coalesce(ls.n, 0) AS times_ordered,
  CAST(coalesce(ls.q, 0) AS BIGINT) AS total_sold, b.price,
  CASE WHEN b.stock = 0 THEN 'OUT OF STOCK' WHEN b.stock <= 5 THEN 'CRITICAL' ELSE 'LOW' END AS stock_status
FROM books b LEFT JOIN an ON an.book_id = b.book_id LEFT JOIN ls ON ls.book_id = b.book_id WHERE b.stock <= 15
