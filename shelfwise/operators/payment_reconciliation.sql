WITH items AS (SELECT DISTINCT order_item_id, order_id, book_id, quantity, unit_price FROM order_items),
e AS (SELECT order_id, sum(quantity * unit_price) AS amt FROM items WHERE quantity > 0 AND unit_price IS NOT NULL GROUP BY 1),
lp AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY payment_id DESC) AS rn FROM payments) WHERE rn = 1),
x AS (SELECT o.order_id, e.amt, lp.amount, lp.payment_status,
  CASE WHEN lower(trim(o.status)) = 'cancelled' THEN 'Refunded'
       WHEN lower(trim(o.status)) = 'pending' AND lp.payment_method = 'Cash on Delivery' THEN 'Pending' ELSE 'Completed' END AS es
  FROM book_orders o JOIN e ON e.order_id = o.order_id LEFT JOIN lp ON lp.order_id = o.order_id)
SELECT order_id, CAST(amt AS DECIMAL(18,2)) AS expected_amount, es AS expected_status, amount AS stored_amount, payment_status AS stored_status
FROM x WHERE amount IS NULL OR amount <> amt OR payment_status IS DISTINCT FROM es
