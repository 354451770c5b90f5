SELECT * FROM (
SELECT 'book_id' AS column_name, count(*) FILTER (WHERE book_id IS NULL) AS n_missing FROM books
UNION ALL SELECT 'title' AS column_name, count(*) FILTER (WHERE title IS NULL) AS n_missing FROM books
UNION ALL SELECT 'language' AS column_name, count(*) FILTER (WHERE language IS NULL) AS n_missing FROM books
UNION ALL SELECT 'num_pages' AS column_name, count(*) FILTER (WHERE num_pages IS NULL) AS n_missing FROM books
UNION ALL SELECT 'publish_date' AS column_name, count(*) FILTER (WHERE publish_date IS NULL) AS n_missing FROM books
UNION ALL SELECT 'avg_rating' AS column_name, count(*) FILTER (WHERE avg_rating IS NULL) AS n_missing FROM books
UNION ALL SELECT 'num_ratings' AS column_name, count(*) FILTER (WHERE num_ratings IS NULL) AS n_missing FROM books
UNION ALL SELECT 'num_reviews' AS column_name, count(*) FILTER (WHERE num_reviews IS NULL) AS n_missing FROM books
UNION ALL SELECT 'price' AS column_name, count(*) FILTER (WHERE price IS NULL) AS n_missing FROM books
UNION ALL SELECT 'stock' AS column_name, count(*) FILTER (WHERE stock IS NULL) AS n_missing FROM books
) WHERE n_missing > 0
