WITH r AS (SELECT DISTINCT * FROM reviews), g AS (SELECT rating, count(*) AS review_count FROM r GROUP BY rating)
SELECT rating, review_count, CAST(CAST((20000 * CAST(review_count AS HUGEINT) + ((SELECT sum(review_count) FROM g))) // NULLIF(2 * ((SELECT sum(review_count) FROM g)), 0) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(5,2)) AS percentage FROM g
