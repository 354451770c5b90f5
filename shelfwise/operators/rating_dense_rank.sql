WITH r AS (SELECT book_id, title, avg_rating, num_ratings,
  CAST(dense_rank() OVER (ORDER BY avg_rating DESC, num_ratings DESC) AS INTEGER) AS rating_rank
  FROM books WHERE avg_rating IS NOT NULL AND num_ratings >= 100)
SELECT * FROM r ORDER BY rating_rank, book_id LIMIT 20
