WITH items AS (SELECT DISTINCT order_item_id, order_id, book_id, quantity, unit_price FROM order_items),
v AS (SELECT o.customer_id, sum(i.quantity * i.unit_price) AS v FROM book_orders o JOIN items i ON i.order_id = o.order_id GROUP BY 1),
r AS (SELECT customer_id, count(*) AS n FROM (SELECT DISTINCT * FROM reviews) GROUP BY 1),
w AS (SELECT customer_id, count(*) AS n FROM wishlists GROUP BY 1)
SELECT c.customer_id, CAST(coalesce(v.v, 0) AS DECIMAL(18,2)) AS true_value,
  CAST(coalesce(v.v, 0) * greatest(coalesce(r.n, 0), 1) * greatest(coalesce(w.n, 0), 1) AS DECIMAL(22,2)) AS published_value
FROM customers c LEFT JOIN v ON v.customer_id = c.customer_id LEFT JOIN r ON r.customer_id = c.customer_id
LEFT JOIN w ON w.customer_id = c.customer_id
WHERE c.customer_id IN (SELECT customer_id FROM book_orders)
