SELECT book_id, price FROM books ORDER BY num_ratings DESC NULLS LAST, book_id LIMIT 100
