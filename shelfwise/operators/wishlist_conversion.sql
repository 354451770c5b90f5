WITH live AS (
  SELECT order_id, customer_id, order_date, status FROM book_orders
  WHERE status IS NOT NULL AND lower(trim(status)) <> 'cancelled'
), items AS (
  SELECT DISTINCT order_item_id, order_id, book_id, quantity, unit_price FROM order_items
), wishes AS (
  SELECT customer_id, book_id, min(added_at) AS added_at FROM wishlists GROUP BY ALL
), judged AS (
  SELECT added_at, EXISTS (SELECT 1 FROM live l JOIN items i USING (order_id) WHERE l.customer_id = w.customer_id
    AND i.book_id = w.book_id AND l.order_date > w.added_at) AS ordered
  FROM wishes w
)
SELECT strftime(added_at, '%Y-%m') AS month, count(*) AS wishes, count(*) FILTER (ordered) AS converted,
  CAST((20000 * count(*) FILTER (ordered) + count(*)) // (2 * count(*)) * 0.01 AS DECIMAL(5,2)) AS conversion_pct
FROM judged GROUP BY month
