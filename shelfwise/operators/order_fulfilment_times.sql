WITH reached AS (
  SELECT order_id, min(changed_at) FILTER (lower(trim(new_status)) = 'shipped') AS s,
    min(changed_at) FILTER (lower(trim(new_status)) = 'delivered') AS d
  FROM order_status_log GROUP BY order_id
), t AS (
  SELECT strftime(order_date, '%Y-%m') AS month, (epoch_us(s) - epoch_us(order_date)) / 86400000000.0 AS ship,
    (epoch_us(d) - epoch_us(order_date)) / 86400000000.0 AS deliver
  FROM book_orders LEFT JOIN reached USING (order_id)
)
SELECT month, count(*) AS orders, count(ship) AS shipped, count(deliver) AS delivered, avg(ship) AS avg_days_to_ship,
  avg(deliver) AS avg_days_to_deliver, median(deliver) AS median_days_to_deliver
FROM t GROUP BY month
