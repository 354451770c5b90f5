WITH live AS (
  SELECT order_id, customer_id, order_date, status FROM book_orders
  WHERE status IS NOT NULL AND lower(trim(status)) <> 'cancelled'
), items AS (
  SELECT DISTINCT order_item_id, order_id, book_id, quantity, unit_price FROM order_items
), sales AS (
  SELECT l.order_id, l.customer_id, l.order_date, i.order_item_id, i.book_id, i.quantity, i.unit_price,
         i.quantity * i.unit_price AS line_total
  FROM live l JOIN items i ON l.order_id = i.order_id
), sp AS (SELECT s.customer_id, sum(s.line_total) AS s FROM sales s JOIN customers c ON c.customer_id = s.customer_id GROUP BY 1),
t AS (SELECT CASE WHEN s >= 10000 THEN 'High Value' WHEN s >= 5000 THEN 'Medium Value' ELSE 'Low Value' END AS spending_tier,
  count(*) AS customers, sum(s) AS r FROM sp GROUP BY 1)
SELECT spending_tier, customers, CAST(r AS DECIMAL(18,2)) AS revenue, CAST(CAST((20000 * abs(CAST((r) * 100 AS HUGEINT)) + abs(CAST(((SELECT sum(r) FROM t)) * 100 AS HUGEINT))) // NULLIF(2 * abs(CAST(((SELECT sum(r) FROM t)) * 100 AS HUGEINT)), 0) * sign(CAST((r) * 100 AS HUGEINT)) * sign(CAST(((SELECT sum(r) FROM t)) * 100 AS HUGEINT)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(7,2)) AS revenue_pct,
  CAST(CAST((2 * abs(CAST((r) * 100 AS HUGEINT)) + (customers)) // NULLIF(2 * (customers), 0) * sign(CAST((r) * 100 AS HUGEINT)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) AS avg_spend FROM t
