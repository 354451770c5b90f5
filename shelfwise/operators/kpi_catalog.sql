SELECT CAST(CAST((2 * abs(CAST((sum(price)) * 100 AS HUGEINT)) + (count(*))) // NULLIF(2 * (count(*)), 0) * sign(CAST((sum(price)) * 100 AS HUGEINT)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(10,2)) AS avg_book_price, CAST(CAST((2 * abs(CAST((sum(avg_rating)) * 100 AS HUGEINT)) + (count(*))) // NULLIF(2 * (count(*)), 0) * sign(CAST((sum(avg_rating)) * 100 AS HUGEINT)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(10,2)) AS avg_book_rating,
  CAST(sum(stock) AS BIGINT) AS total_inventory_units FROM books WHERE avg_rating IS NOT NULL
