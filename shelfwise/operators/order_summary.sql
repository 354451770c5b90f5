WITH items AS (SELECT DISTINCT order_item_id, order_id, book_id, quantity, unit_price FROM order_items),
ls AS (SELECT order_id, count(*) AS n, sum(quantity) AS q, sum(quantity * unit_price) AS amt FROM items GROUP BY order_id),
lp AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY payment_id DESC) AS rn FROM payments) WHERE rn = 1)
SELECT o.order_id, o.order_date, o.status AS order_status, o.customer_id, c.first_name || ' ' || c.last_name AS customer_name,
  c.email, c.phone, coalesce(ls.n, 0) AS total_items, CAST(ls.q AS BIGINT) AS total_quantity, CAST(ls.amt AS DECIMAL(18,2)) AS order_total,
  lp.payment_id, lp.payment_method, lp.payment_status, lp.payment_date
FROM book_orders o JOIN customers c ON c.customer_id = o.customer_id LEFT JOIN ls ON ls.order_id = o.order_id
LEFT JOIN lp ON lp.order_id = o.order_id
