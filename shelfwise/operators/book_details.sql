WITH an AS (SELECT l.book_id, string_agg(DISTINCT a.author_name, ', ' ORDER BY a.author_name) AS authors
  FROM (SELECT DISTINCT book_id, author_id FROM book_authors) l JOIN authors a ON a.author_id = l.author_id GROUP BY l.book_id),
cn AS (SELECT l.book_id, string_agg(DISTINCT c.category_name, ', ' ORDER BY c.category_name) AS categories
  FROM (SELECT DISTINCT book_id, category_id FROM book_categories) l JOIN categories c ON c.category_id = l.category_id GROUP BY l.book_id)
SELECT b.book_id, b.title, b.description, an.authors, cn.categories, b.series, b.isbn, b.isbn13, b.language, b.publish_date,
  b.first_publish_date, b.num_pages, b.avg_rating, b.num_ratings, b.num_reviews, b.price, b.stock
FROM books b LEFT JOIN an ON an.book_id = b.book_id LEFT JOIN cn ON cn.book_id = b.book_id
