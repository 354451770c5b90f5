WITH RECURSIVE items AS (SELECT DISTINCT order_item_id, order_id, book_id, quantity, unit_price FROM order_items),
lines AS (SELECT i.order_item_id, i.order_id, i.book_id, i.quantity, b.stock FROM items i JOIN books b ON b.book_id = i.book_id),
n AS (SELECT *, row_number() OVER (PARTITION BY book_id ORDER BY order_item_id) AS rn FROM lines),
walk(book_id, rn, order_item_id, quantity, accepted, left_after) AS (
  SELECT book_id, 0, CAST(NULL AS BIGINT), CAST(NULL AS INTEGER), CAST(NULL AS BOOLEAN), stock FROM books
  WHERE book_id IN (SELECT book_id FROM lines)
  UNION ALL
  SELECT n.book_id, n.rn, n.order_item_id, n.quantity,
    (w.left_after IS NULL OR w.left_after >= n.quantity),
    CASE WHEN w.left_after IS NULL THEN NULL WHEN w.left_after >= n.quantity THEN w.left_after - n.quantity ELSE w.left_after END
  FROM walk w JOIN n ON n.book_id = w.book_id AND n.rn = w.rn + 1)
SELECT order_item_id, book_id, quantity, accepted FROM walk WHERE rn > 0
