WITH links AS (SELECT DISTINCT book_id, category_id FROM book_categories),
per_cat AS (
  SELECT l.category_id, count(*) AS book_count, sum(b.price) AS ps, sum(b.avg_rating) AS rs, count(b.avg_rating) AS rn
  FROM links l JOIN books b ON b.book_id = l.book_id GROUP BY l.category_id HAVING count(*) >= 5)
SELECT c.category_name, p.book_count, CAST(CAST((2 * abs(CAST((p.ps) * 100 AS HUGEINT)) + (p.book_count)) // NULLIF(2 * (p.book_count), 0) * sign(CAST((p.ps) * 100 AS HUGEINT)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(10,2)) AS avg_price, CAST(CAST((2 * abs(CAST((p.rs) * 100 AS HUGEINT)) + (p.rn)) // NULLIF(2 * (p.rn), 0) * sign(CAST((p.rs) * 100 AS HUGEINT)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(10,2)) AS avg_rating
FROM per_cat p JOIN categories c ON c.category_id = p.category_id
