SELECT language, count(*) AS book_count FROM books GROUP BY language
