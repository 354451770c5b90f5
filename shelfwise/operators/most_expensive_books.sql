SELECT book_id, title, price, stock FROM books ORDER BY price DESC NULLS LAST, book_id LIMIT 10
