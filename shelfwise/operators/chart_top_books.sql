WITH items AS (SELECT DISTINCT order_item_id, order_id, book_id, quantity, unit_price FROM order_items),
r AS (SELECT book_id, sum(quantity * unit_price) AS r FROM items GROUP BY book_id)
SELECT b.book_id, b.title, CAST(r.r AS DECIMAL(18,2)) AS total_revenue FROM r JOIN books b ON b.book_id = r.book_id
WHERE r.r > 0 ORDER BY r.r DESC, b.book_id LIMIT 10
