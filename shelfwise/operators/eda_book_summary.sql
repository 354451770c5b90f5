WITH cb AS (SELECT book_id, title, language, CASE WHEN num_pages >= 0 THEN num_pages END AS num_pages, publish_date,
  CASE WHEN avg_rating BETWEEN 0 AND 5 THEN avg_rating END AS avg_rating, num_ratings, num_reviews, price, stock
  FROM books WHERE price > 0), m AS (SELECT quantile_cont(CAST(price * 100 AS BIGINT), 0.5) AS mc FROM cb)
SELECT count(*) AS n_books, min(price) AS min_price, max(price) AS max_price, CAST(CAST((2 * abs(CAST((sum(price)) * 100 AS HUGEINT)) + (count(*))) // NULLIF(2 * (count(*)), 0) * sign(CAST((sum(price)) * 100 AS HUGEINT)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(10,2)) AS avg_price,
  CAST(CAST((CAST(round((SELECT mc FROM m) * 2) AS BIGINT) + 1) // 2 AS DECIMAL(38,0)) * 0.01 AS DECIMAL(10,2)) AS median_price,
  CAST(CAST((2 * abs(CAST((sum(avg_rating)) * 100 AS HUGEINT)) + (count(avg_rating))) // NULLIF(2 * (count(avg_rating)), 0) * sign(CAST((sum(avg_rating)) * 100 AS HUGEINT)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(10,2)) AS avg_rating, CAST(sum(stock) AS BIGINT) AS total_units FROM cb
