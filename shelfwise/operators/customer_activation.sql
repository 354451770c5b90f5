WITH live AS (
  SELECT order_id, customer_id, order_date, status FROM book_orders
  WHERE status IS NOT NULL AND lower(trim(status)) <> 'cancelled'
), items AS (
  SELECT DISTINCT order_item_id, order_id, book_id, quantity, unit_price FROM order_items
), sales AS (
  SELECT l.order_id, l.customer_id, l.order_date, i.order_item_id, i.book_id, i.quantity, i.unit_price,
         i.quantity * i.unit_price AS line_total
  FROM live l JOIN items i ON l.order_id = i.order_id
), n AS (SELECT customer_id, count(*) AS n FROM live GROUP BY customer_id),
c AS (SELECT count(*) AS registered, count(*) FILTER (WHERE n.n >= 1) AS active, count(*) FILTER (WHERE n.n > 1) AS repeat_buyers
  FROM customers cu LEFT JOIN n ON n.customer_id = cu.customer_id)
SELECT registered, active, repeat_buyers, CAST(CAST((2 * 100 * 100 * CAST(active AS HUGEINT) + (registered)) // NULLIF(2 * (registered), 0) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(7,2)) AS active_pct, CAST(CAST((2 * 100 * 100 * CAST(repeat_buyers AS HUGEINT) + (active)) // NULLIF(2 * (active), 0) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(7,2)) AS repeat_pct FROM c
