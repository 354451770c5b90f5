WITH live AS (
  SELECT order_id, CAST(order_date AS DATE) AS d FROM book_orders
  WHERE status IS NOT NULL AND lower(trim(status)) <> 'cancelled'
), items AS (
  SELECT DISTINCT order_item_id, order_id, quantity, unit_price FROM order_items
), days AS (
  SELECT CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS d FROM live
), daily AS (
  SELECT d, (SELECT count(*) FROM live l WHERE l.d = days.d) AS n,
    coalesce((SELECT sum(i.quantity * i.unit_price) FROM live l JOIN items i USING (order_id) WHERE l.d = days.d), 0) AS r
  FROM days
), framed AS (
  SELECT d, n, r, sum(n) OVER w7 AS n7, count(*) OVER w7 AS c7, sum(r) OVER w30 AS r30 FROM daily
  WINDOW w7 AS (ORDER BY d RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW),
         w30 AS (ORDER BY d RANGE BETWEEN INTERVAL 29 DAY PRECEDING AND CURRENT ROW)
)
SELECT d AS order_date, n AS daily_orders,
  CAST(CAST((200 * CAST(n7 AS HUGEINT) + c7) // (2 * c7) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(10,2)) AS moving_avg_7day,
  CAST(r AS DECIMAL(18,2)) AS daily_revenue, CAST(r30 AS DECIMAL(22,2)) AS rolling_30day_revenue FROM framed
