WITH l AS (SELECT DISTINCT book_id, category_id FROM book_categories),
tot AS (SELECT count(*) AS n, count(DISTINCT book_id) AS b FROM l)
SELECT c.category_name, count(*) AS links, CAST(CAST((2 * 100 * 100 * CAST(count(*) AS HUGEINT) + ((SELECT n FROM tot))) // NULLIF(2 * ((SELECT n FROM tot)), 0) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(7,2)) AS link_pct,
  CAST(CAST((200 * abs(CAST((SELECT n FROM tot) AS HUGEINT)) + ((SELECT b FROM tot))) // NULLIF(2 * ((SELECT b FROM tot)), 0) * sign((SELECT n FROM tot)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(10,2)) AS links_per_book
FROM l JOIN categories c ON c.category_id = l.category_id GROUP BY c.category_id, c.category_name
