SELECT book_id, price, CASE WHEN price <= 300 THEN 'Budget (<300)' WHEN price <= 500 THEN 'Mid (300-500)' WHEN price <= 700 THEN 'Premium (500-700)' ELSE 'Luxury (700+)' END AS price_band, CAST(floor(year(publish_date) / 10) * 10 AS INTEGER) AS publish_decade
FROM books WHERE price > 0
