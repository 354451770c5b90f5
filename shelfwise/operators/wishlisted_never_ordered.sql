SELECT b.book_id, b.title, count(*) AS wishlist_count
FROM books b JOIN wishlists w ON w.book_id = b.book_id
WHERE NOT EXISTS (SELECT 1 FROM order_items i WHERE i.book_id = b.book_id)
GROUP BY b.book_id, b.title ORDER BY wishlist_count DESC, b.book_id LIMIT 10
