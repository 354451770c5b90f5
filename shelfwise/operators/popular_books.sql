WITH an AS (SELECT l.book_id, string_agg(DISTINCT a.author_name, ', ' ORDER BY a.author_name) AS authors
  FROM (SELECT DISTINCT book_id, author_id FROM book_authors) l JOIN authors a ON a.author_id = l.author_id GROUP BY l.book_id), items AS (SELECT DISTINCT order_item_id, order_id, book_id, quantity, unit_price FROM order_items),
ls AS (SELECT book_id, count(*) AS n, sum(quantity) AS q, sum(quantity * unit_price) AS amt FROM items GROUP BY book_id),
w AS (SELECT book_id, count(*) AS n FROM wishlists GROUP BY book_id),
r AS (SELECT book_id, count(*) AS n FROM (SELECT DISTINCT * FROM reviews) GROUP BY book_id)
SELECT b.book_id, b.title, an.authors, b.avg_rating, b.num_ratings, b.num_reviews, b.price, b.stock,
  coalesce(ls.n, 0) AS times_ordered, CAST(coalesce(ls.q, 0) AS BIGINT) AS total_copies_sold,
  CAST(coalesce(ls.amt, 0) AS DECIMAL(18,2)) AS total_revenue, coalesce(w.n, 0) AS times_wishlisted, coalesce(r.n, 0) AS review_count
FROM books b LEFT JOIN an ON an.book_id = b.book_id LEFT JOIN ls ON ls.book_id = b.book_id
LEFT JOIN w ON w.book_id = b.book_id LEFT JOIN r ON r.book_id = b.book_id
