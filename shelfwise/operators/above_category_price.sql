WITH links AS (SELECT DISTINCT l.book_id, l.category_id FROM book_categories l
  JOIN books b ON b.book_id = l.book_id JOIN categories c ON c.category_id = l.category_id),
lp AS (SELECT l.book_id, l.category_id, b.title, b.price, c.category_name FROM links l JOIN books b ON b.book_id = l.book_id
  JOIN categories c ON c.category_id = l.category_id),
m AS (SELECT category_id, sum(price) AS ps, count(*) AS n FROM lp GROUP BY category_id)
SELECT lp.book_id, lp.title, lp.category_name, lp.price FROM lp JOIN m ON m.category_id = lp.category_id
WHERE lp.price * m.n > m.ps ORDER BY lp.category_name, lp.price DESC, lp.book_id LIMIT 20
