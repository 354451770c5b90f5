SELECT book_id, title, stock,
  CASE WHEN stock = 0 THEN 'OUT OF STOCK' WHEN stock <= 5 THEN 'CRITICAL' ELSE 'LOW' END AS stock_status
FROM books WHERE stock <= 15 ORDER BY stock, book_id LIMIT 20
