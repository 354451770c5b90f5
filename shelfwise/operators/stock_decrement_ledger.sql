WITH items AS (SELECT DISTINCT order_item_id, order_id, book_id, quantity, unit_price FROM order_items),
lines AS (SELECT i.order_item_id, i.order_id, i.book_id, i.quantity, b.stock FROM items i JOIN books b ON b.book_id = i.book_id),
c AS (SELECT *, sum(quantity) OVER (PARTITION BY book_id ORDER BY order_item_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum FROM lines)
SELECT order_item_id, book_id, CAST(stock - (cum - quantity) AS INTEGER) AS old_stock, CAST(stock - cum AS INTEGER) AS new_stock,
  CAST(-quantity AS INTEGER) AS change_amount, 'Order item added (order_id: ' || order_id || ')' AS change_reason FROM c
