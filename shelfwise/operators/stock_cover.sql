WITH live AS (
  SELECT order_id, customer_id, order_date, status FROM book_orders
  WHERE status IS NOT NULL AND lower(trim(status)) <> 'cancelled'
), items AS (
  SELECT DISTINCT order_item_id, order_id, book_id, quantity, unit_price FROM order_items
), sold AS (
  SELECT book_id, sum(quantity) FILTER (order_date >= TIMESTAMP '2024-10-03') AS units, max(order_date) AS latest
  FROM live JOIN items USING (order_id) WHERE order_date < TIMESTAMP '2025-01-01' GROUP BY book_id
)
SELECT book_id, title, stock, CAST(coalesce(units, 0) AS BIGINT) AS units_90d, CAST(latest AS DATE) AS last_sold,
  CASE WHEN units > 0 THEN CAST((2 * abs(stock) * 900 + units) // (2 * units) * sign(stock) * 0.1 AS DECIMAL(18,1)) END AS days_of_cover,
  CAST(stock * price AS DECIMAL(18,2)) AS stock_value
FROM books LEFT JOIN sold USING (book_id)
