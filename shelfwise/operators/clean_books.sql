WITH cb AS (SELECT book_id, title, language, CASE WHEN num_pages >= 0 THEN num_pages END AS num_pages, publish_date,
  CASE WHEN avg_rating BETWEEN 0 AND 5 THEN avg_rating END AS avg_rating, num_ratings, num_reviews, price, stock
  FROM books WHERE price > 0) SELECT * FROM cb
