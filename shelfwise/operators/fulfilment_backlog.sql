WITH items AS (SELECT DISTINCT order_item_id, order_id, book_id, quantity, unit_price FROM order_items),
o AS (SELECT order_id, CASE lower(trim(status)) WHEN 'pending' THEN 'Pending' WHEN 'processing' THEN 'Processing' END AS status FROM book_orders),
s AS (SELECT * FROM (VALUES ('Pending'), ('Processing')) v(status))
SELECT s.status, (SELECT count(*) FROM o WHERE o.status = s.status) AS orders,
  CAST(coalesce((SELECT sum(i.quantity * i.unit_price) FROM o JOIN items i ON i.order_id = o.order_id WHERE o.status = s.status), 0) AS DECIMAL(18,2)) AS committed_revenue
FROM s
