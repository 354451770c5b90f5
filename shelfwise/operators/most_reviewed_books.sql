WITH r AS (SELECT DISTINCT * FROM reviews)
SELECT b.book_id, b.title, count(*) AS review_count, CAST(CAST((200 * abs(CAST(sum(r.rating) AS HUGEINT)) + (count(*))) // NULLIF(2 * (count(*)), 0) * sign(sum(r.rating)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(10,2)) AS avg_customer_rating
FROM r JOIN books b ON b.book_id = r.book_id GROUP BY b.book_id, b.title ORDER BY review_count DESC, b.book_id LIMIT 10
