WITH top AS (SELECT c.category_id, c.category_name, count(DISTINCT l.book_id) AS book_count
  FROM book_categories l JOIN categories c ON c.category_id = l.category_id GROUP BY 1, 2 ORDER BY book_count DESC, c.category_id LIMIT 10)
SELECT category_name, book_count, CAST(CAST((2 * 1000 * CAST(book_count AS HUGEINT) + ((SELECT sum(book_count) FROM top))) // NULLIF(2 * ((SELECT sum(book_count) FROM top)), 0) AS DECIMAL(38,0)) * 0.1 AS DECIMAL(5,1)) AS pct FROM top
