SELECT i.order_item_id, i.order_id, o.customer_id, o.order_date, o.status, i.book_id, i.quantity, i.unit_price,
  CAST(i.quantity * i.unit_price AS DECIMAL(18,2)) AS line_total FROM order_items i JOIN book_orders o ON o.order_id = i.order_id
