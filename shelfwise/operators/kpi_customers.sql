WITH items AS (SELECT DISTINCT order_item_id, order_id, book_id, quantity, unit_price FROM order_items),
o AS (SELECT customer_id, count(*) AS n FROM book_orders WHERE customer_id IN (SELECT customer_id FROM customers) GROUP BY customer_id),
v AS (SELECT o2.customer_id, sum(i.quantity * i.unit_price) AS v FROM book_orders o2 JOIN items i ON i.order_id = o2.order_id GROUP BY 1),
cv AS (SELECT o.customer_id, o.n, coalesce(v.v, 0) AS v FROM o LEFT JOIN v ON v.customer_id = o.customer_id)
SELECT CAST(CAST((2 * abs(CAST((sum(v)) * 100 AS HUGEINT)) + (count(*))) // NULLIF(2 * (count(*)), 0) * sign(CAST((sum(v)) * 100 AS HUGEINT)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) AS avg_customer_ltv, CAST(CAST((200 * abs(CAST(sum(n) AS HUGEINT)) + (count(*))) // NULLIF(2 * (count(*)), 0) * sign(sum(n)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(10,2)) AS avg_orders_per_customer,
  CAST(count(*) FILTER (WHERE n > 1) AS DOUBLE) * 100 / CAST(count(*) AS DOUBLE) AS repeat_rate FROM cv
