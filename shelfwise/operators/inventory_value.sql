SELECT count(*) AS total_titles, CAST(sum(stock) AS BIGINT) AS total_units,
  CAST(sum(price * stock) AS DECIMAL(18,2)) AS total_inventory_value FROM books
