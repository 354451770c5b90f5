WITH changes AS (
  SELECT order_id, changed_at, lower(trim(old_status)) AS stage,
         row_number() OVER (PARTITION BY order_id ORDER BY changed_at, log_id) AS nth
  FROM order_status_log WHERE lower(trim(new_status)) = 'cancelled'
), lost AS (
  SELECT o.order_id, strftime(o.order_date, '%Y-%m') AS month, c.stage,
         date_diff('microsecond', o.order_date, c.changed_at) / 3600000000 AS hours,
         EXISTS (FROM payments p WHERE p.order_id = o.order_id AND lower(trim(p.payment_status)) = 'failed'
                 AND p.payment_date < c.changed_at) AS unpaid,
         (SELECT sum(i.quantity * i.unit_price) FROM (SELECT DISTINCT * FROM order_items) i
          WHERE i.order_id = o.order_id) AS amount
  FROM book_orders o JOIN changes c ON c.order_id = o.order_id AND c.nth = 1
), placed AS (
  SELECT strftime(order_date, '%Y-%m') AS month, count(*) AS orders FROM book_orders GROUP BY 1
)
SELECT l.month, l.stage, count(*) AS orders,
       CAST(floor(10000 * count(*) / p.orders + 0.5) / 100 AS DECIMAL(5,2)) AS pct_of_month,
       count(*) FILTER (WHERE unpaid) AS after_failed_payment,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(18,2)) AS lost_revenue, avg(hours) AS avg_hours
FROM lost l JOIN placed p USING (month)
GROUP BY l.month, l.stage, p.orders
ORDER BY 1, 2
