SELECT book_id, title, avg_rating, num_ratings, num_reviews FROM books
WHERE avg_rating >= 4.5 AND num_reviews < 100 AND num_ratings > 0
ORDER BY avg_rating DESC, num_ratings DESC, book_id LIMIT 15
