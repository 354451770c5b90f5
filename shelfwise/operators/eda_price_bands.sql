WITH cb AS (SELECT book_id, title, language, CASE WHEN num_pages >= 0 THEN num_pages END AS num_pages, publish_date,
  CASE WHEN avg_rating BETWEEN 0 AND 5 THEN avg_rating END AS avg_rating, num_ratings, num_reviews, price, stock
  FROM books WHERE price > 0), g AS (SELECT CASE WHEN price <= 300 THEN 'Budget (<300)' WHEN price <= 500 THEN 'Mid (300-500)' WHEN price <= 700 THEN 'Premium (500-700)' ELSE 'Luxury (700+)' END AS price_band, count(*) AS n FROM cb GROUP BY 1),
b AS (SELECT * FROM (VALUES ('Budget (<300)'), ('Mid (300-500)'), ('Premium (500-700)'), ('Luxury (700+)')) v(price_band))
SELECT b.price_band, CAST(coalesce(g.n, 0) AS BIGINT) AS count FROM b LEFT JOIN g ON g.price_band = b.price_band
