WITH live AS (
  SELECT order_id, customer_id, order_date, status FROM book_orders
  WHERE status IS NOT NULL AND lower(trim(status)) <> 'cancelled'
), items AS (
  SELECT DISTINCT order_item_id, order_id, book_id, quantity, unit_price FROM order_items
), sales AS (
  SELECT l.order_id, l.customer_id, l.order_date, i.order_item_id, i.book_id, i.quantity, i.unit_price,
         i.quantity * i.unit_price AS line_total
  FROM live l JOIN items i ON l.order_id = i.order_id
), sp AS (SELECT customer_id, sum(line_total) AS s FROM sales GROUP BY 1),
c AS (SELECT c.customer_id, coalesce(sp.s, 0) AS v FROM customers c LEFT JOIN sp ON sp.customer_id = c.customer_id),
t AS (SELECT customer_id, v,
  CASE WHEN v >= 50000 THEN 'Platinum' WHEN v >= 25000 THEN 'Gold' WHEN v >= 10000 THEN 'Silver' WHEN v >= 5000 THEN 'Bronze' ELSE 'Regular' END AS tier,
  CAST(CASE WHEN v >= 50000 THEN 20 WHEN v >= 25000 THEN 15 WHEN v >= 10000 THEN 10 WHEN v >= 5000 THEN 5 ELSE 0 END AS DECIMAL(5,2)) AS d FROM c)
SELECT customer_id, tier AS loyalty_tier, CAST(v AS DECIMAL(18,2)) AS lifetime_value, d AS discount_percentage,
  'Customer tier: ' || tier || ' with ' || CAST(d AS VARCHAR) || '% discount' AS message FROM t
