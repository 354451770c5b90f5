WITH live AS (
  SELECT order_id, CAST(date_trunc('month', order_date) AS DATE) AS m FROM book_orders
  WHERE status IS NOT NULL AND lower(trim(status)) <> 'cancelled'
), items AS (
  SELECT DISTINCT order_item_id, order_id, book_id, quantity, unit_price FROM order_items
), links AS (SELECT DISTINCT book_id, category_id FROM book_categories
), sold AS (
  SELECT k.category_id, l.m, coalesce(sum(i.quantity * i.unit_price), 0) AS r
  FROM live l JOIN items i USING (order_id) JOIN links k USING (book_id) GROUP BY ALL
), months AS (
  SELECT CAST(unnest(generate_series(min(m) + INTERVAL 1 MONTH, max(m), INTERVAL 1 MONTH)) AS DATE) AS m FROM live
), moves AS (
  SELECT months.m, c.category_id, c.category_name, coalesce(a.r, 0) AS r, coalesce(b.r, 0) AS p
  FROM months CROSS JOIN categories c
  LEFT JOIN sold a ON a.category_id = c.category_id AND a.m = months.m
  LEFT JOIN sold b ON b.category_id = c.category_id AND b.m = months.m - INTERVAL 1 MONTH
  WHERE a.m IS NOT NULL OR b.m IS NOT NULL
)
SELECT strftime(m, '%Y-%m') AS month, category_id, category_name, CAST(r AS DECIMAL(18,2)) AS revenue,
  CAST(p AS DECIMAL(18,2)) AS previous_revenue, CAST(r - p AS DECIMAL(18,2)) AS change,
  CAST(rank() OVER (PARTITION BY m ORDER BY r - p DESC) AS INTEGER) AS change_rank,
  CAST(coalesce((SELECT sum(b.stock) FROM links k JOIN books b USING (book_id) WHERE k.category_id = moves.category_id), 0) AS BIGINT) AS units_in_stock
FROM moves
