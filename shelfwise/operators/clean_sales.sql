WITH cs AS (SELECT o.order_id, o.customer_id, o.order_date, o.status, i.book_id, i.quantity, i.unit_price,
  CAST(i.quantity * i.unit_price AS DECIMAL(18,2)) AS line_total, strftime(o.order_date, '%Y-%m') AS order_month
  FROM order_items i JOIN book_orders o ON o.order_id = i.order_id
  WHERE o.status IS DISTINCT FROM 'Cancelled' AND i.quantity > 0 AND i.unit_price > 0) SELECT * FROM cs
