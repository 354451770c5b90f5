WITH r AS (SELECT DISTINCT * FROM reviews),
touched AS (SELECT DISTINCT book_id FROM r WHERE review_date >= TIMESTAMP '2024-07-01')
SELECT book_id, CAST(CAST((200 * abs(CAST(sum(rating) AS HUGEINT)) + (count(*))) // NULLIF(2 * (count(*)), 0) * sign(sum(rating)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(3,2)) AS avg_rating, count(*) AS num_reviews
FROM r WHERE book_id IN (SELECT book_id FROM touched) GROUP BY book_id
