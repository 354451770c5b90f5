WITH line AS (
  SELECT DISTINCT order_id, book_id FROM order_items JOIN book_orders USING (order_id)
  WHERE status IS NOT NULL AND lower(trim(status)) <> 'cancelled'
), held AS (SELECT book_id, count(*) AS n FROM line GROUP BY book_id
), pair AS (
  SELECT a.book_id, b.book_id AS other, count(*) AS k FROM line a JOIN line b USING (order_id)
  WHERE a.book_id <> b.book_id GROUP BY ALL
)
SELECT p.book_id, CAST(row_number() OVER (PARTITION BY p.book_id ORDER BY k DESC, o.n, other) AS INTEGER) AS position,
  other AS other_book_id, k AS orders_together,
  CAST(CAST((20000 * k + h.n) // (2 * h.n) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(5,2)) AS confidence_pct,
  CAST(k AS DOUBLE) * (SELECT count(DISTINCT order_id) FROM line) / (CAST(h.n AS DOUBLE) * o.n) AS lift
FROM pair p JOIN held h ON h.book_id = p.book_id JOIN held o ON o.book_id = other
QUALIFY position <= 5
