WITH live AS (
  SELECT order_id, customer_id, order_date, status FROM book_orders
  WHERE status IS NOT NULL AND lower(trim(status)) <> 'cancelled'
), items AS (
  SELECT DISTINCT order_item_id, order_id, book_id, quantity, unit_price FROM order_items
), sales AS (
  SELECT l.order_id, l.customer_id, l.order_date, i.order_item_id, i.book_id, i.quantity, i.unit_price,
         i.quantity * i.unit_price AS line_total
  FROM live l JOIN items i ON l.order_id = i.order_id
)
SELECT strftime(order_date, '%Y-%m') AS month, CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month_num,
  monthname(order_date) AS month_name, count(DISTINCT order_id) AS total_orders, CAST(sum(quantity) AS BIGINT) AS total_books_sold,
  CAST(sum(line_total) AS DECIMAL(18,2)) AS total_revenue, CAST(CAST((2 * abs(CAST((sum(line_total)) * 100 AS HUGEINT)) + (count(line_total))) // NULLIF(2 * (count(line_total)), 0) * sign(CAST((sum(line_total)) * 100 AS HUGEINT)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) AS avg_order_value,
  count(DISTINCT customer_id) AS unique_customers
FROM sales GROUP BY 1, 2, 3, 4
