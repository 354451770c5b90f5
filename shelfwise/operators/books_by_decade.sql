SELECT CAST(CAST(floor(year(publish_date) / 10) * 10 AS INTEGER) AS VARCHAR) || 's' AS decade, count(*) AS book_count
FROM books WHERE publish_date IS NOT NULL GROUP BY 1
