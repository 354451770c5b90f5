WITH items AS (SELECT DISTINCT order_item_id, order_id, book_id, quantity, unit_price FROM order_items),
o AS (SELECT customer_id, count(*) AS n, max(order_date) AS last FROM book_orders GROUP BY customer_id),
s AS (SELECT o.customer_id, sum(i.quantity * i.unit_price) AS v, count(i.quantity * i.unit_price) AS np
  FROM book_orders o JOIN items i ON i.order_id = o.order_id GROUP BY o.customer_id),
r AS (SELECT customer_id, count(*) AS n, sum(rating) AS rs FROM (SELECT DISTINCT * FROM reviews) GROUP BY customer_id),
w AS (SELECT customer_id, count(*) AS n FROM wishlists GROUP BY customer_id)
SELECT c.customer_id, c.first_name || ' ' || c.last_name AS customer_name, c.email, c.created_at AS registration_date, coalesce(o.n, 0) AS total_orders,
  CAST(coalesce(s.v, 0) AS DECIMAL(18,2)) AS lifetime_value, coalesce(CAST(CAST((2 * abs(CAST((s.v) * 100 AS HUGEINT)) + (s.np)) // NULLIF(2 * (s.np), 0) * sign(CAST((s.v) * 100 AS HUGEINT)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)), CAST(0 AS DECIMAL(18,2))) AS avg_order_value,
  o.last AS last_order_date, CAST(date_diff('day', CAST(o.last AS DATE), DATE '2025-01-01') AS INTEGER) AS days_since_last_order,
  coalesce(r.n, 0) AS total_reviews, coalesce(CAST(CAST((200 * abs(CAST(r.rs AS HUGEINT)) + (r.n)) // NULLIF(2 * (r.n), 0) * sign(r.rs) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(10,2)), CAST(0 AS DECIMAL(10,2))) AS avg_rating_given,
  coalesce(w.n, 0) AS wishlist_items
FROM customers c LEFT JOIN o ON o.customer_id = c.customer_id LEFT JOIN s ON s.customer_id = c.customer_id
LEFT JOIN r ON r.customer_id = c.customer_id LEFT JOIN w ON w.customer_id = c.customer_id
