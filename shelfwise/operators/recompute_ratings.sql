WITH r AS (SELECT book_id, sum(rating) AS s, count(*) AS n FROM (SELECT DISTINCT * FROM reviews) GROUP BY 1)
SELECT b.book_id, b.avg_rating AS old_rating, coalesce(CAST(CAST((200 * abs(CAST(r.s AS HUGEINT)) + (r.n)) // NULLIF(2 * (r.n), 0) * sign(r.s) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(3,2)), CAST(0 AS DECIMAL(3,2))) AS new_rating,
  coalesce(r.n, 0) AS review_count FROM books b LEFT JOIN r ON r.book_id = b.book_id
