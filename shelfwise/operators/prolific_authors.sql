WITH links AS (SELECT DISTINCT book_id, author_id FROM book_authors)
SELECT a.author_id, a.author_name, count(*) AS total_books
FROM links l JOIN authors a ON a.author_id = l.author_id
GROUP BY a.author_id, a.author_name ORDER BY total_books DESC, a.author_id LIMIT 15
