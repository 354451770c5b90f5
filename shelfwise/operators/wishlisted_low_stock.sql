SELECT b.book_id, b.title, b.stock, count(*) AS wishlist_count
FROM books b JOIN wishlists w ON w.book_id = b.book_id WHERE b.stock <= 25
GROUP BY b.book_id, b.title, b.stock ORDER BY wishlist_count DESC, b.book_id LIMIT 15
