SELECT 'books' AS table_name, 'book_id' AS key_name, CAST(book_id AS VARCHAR) AS key_value, count(*) AS n FROM books WHERE book_id IS NOT NULL GROUP BY book_id HAVING count(*) > 1
UNION ALL
SELECT 'authors' AS table_name, 'author_id' AS key_name, CAST(author_id AS VARCHAR) AS key_value, count(*) AS n FROM authors WHERE author_id IS NOT NULL GROUP BY author_id HAVING count(*) > 1
UNION ALL
SELECT 'categories' AS table_name, 'category_id' AS key_name, CAST(category_id AS VARCHAR) AS key_value, count(*) AS n FROM categories WHERE category_id IS NOT NULL GROUP BY category_id HAVING count(*) > 1
UNION ALL
SELECT 'customers' AS table_name, 'customer_id' AS key_name, CAST(customer_id AS VARCHAR) AS key_value, count(*) AS n FROM customers WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1
UNION ALL
SELECT 'book_orders' AS table_name, 'order_id' AS key_name, CAST(order_id AS VARCHAR) AS key_value, count(*) AS n FROM book_orders WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1
UNION ALL
SELECT 'order_items' AS table_name, 'order_item_id' AS key_name, CAST(order_item_id AS VARCHAR) AS key_value, count(*) AS n FROM order_items WHERE order_item_id IS NOT NULL GROUP BY order_item_id HAVING count(*) > 1
UNION ALL
SELECT 'payments' AS table_name, 'payment_id' AS key_name, CAST(payment_id AS VARCHAR) AS key_value, count(*) AS n FROM payments WHERE payment_id IS NOT NULL GROUP BY payment_id HAVING count(*) > 1
UNION ALL
SELECT 'reviews' AS table_name, 'review_id' AS key_name, CAST(review_id AS VARCHAR) AS key_value, count(*) AS n FROM reviews WHERE review_id IS NOT NULL GROUP BY review_id HAVING count(*) > 1
UNION ALL
SELECT 'wishlists' AS table_name, 'wishlist_id' AS key_name, CAST(wishlist_id AS VARCHAR) AS key_value, count(*) AS n FROM wishlists WHERE wishlist_id IS NOT NULL GROUP BY wishlist_id HAVING count(*) > 1
UNION ALL
SELECT 'book_authors' AS table_name, 'book_id,author_id' AS key_name, CAST(book_id AS VARCHAR) || ',' || CAST(author_id AS VARCHAR) AS key_value, count(*) AS n FROM book_authors WHERE book_id IS NOT NULL AND author_id IS NOT NULL GROUP BY book_id, author_id HAVING count(*) > 1
UNION ALL
SELECT 'book_categories' AS table_name, 'book_id,category_id' AS key_name, CAST(book_id AS VARCHAR) || ',' || CAST(category_id AS VARCHAR) AS key_value, count(*) AS n FROM book_categories WHERE book_id IS NOT NULL AND category_id IS NOT NULL GROUP BY book_id, category_id HAVING count(*) > 1
UNION ALL
SELECT 'books' AS table_name, 'isbn' AS key_name, CAST(isbn AS VARCHAR) AS key_value, count(*) AS n FROM books WHERE isbn IS NOT NULL GROUP BY isbn HAVING count(*) > 1
UNION ALL
SELECT 'books' AS table_name, 'isbn13' AS key_name, CAST(isbn13 AS VARCHAR) AS key_value, count(*) AS n FROM books WHERE isbn13 IS NOT NULL GROUP BY isbn13 HAVING count(*) > 1
UNION ALL
SELECT 'categories' AS table_name, 'category_name' AS key_name, CAST(category_name AS VARCHAR) AS key_value, count(*) AS n FROM categories WHERE category_name IS NOT NULL GROUP BY category_name HAVING count(*) > 1
UNION ALL
SELECT 'customers' AS table_name, 'email' AS key_name, CAST(email AS VARCHAR) AS key_value, count(*) AS n FROM customers WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1
UNION ALL
SELECT 'payments' AS table_name, 'order_id' AS key_name, CAST(order_id AS VARCHAR) AS key_value, count(*) AS n FROM payments WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1
UNION ALL
SELECT 'reviews' AS table_name, 'customer_id,book_id' AS key_name, CAST(customer_id AS VARCHAR) || ',' || CAST(book_id AS VARCHAR) AS key_value, count(*) AS n FROM reviews WHERE customer_id IS NOT NULL AND book_id IS NOT NULL GROUP BY customer_id, book_id HAVING count(*) > 1
UNION ALL
SELECT 'wishlists' AS table_name, 'customer_id,book_id' AS key_name, CAST(customer_id AS VARCHAR) || ',' || CAST(book_id AS VARCHAR) AS key_value, count(*) AS n FROM wishlists WHERE customer_id IS NOT NULL AND book_id IS NOT NULL GROUP BY customer_id, book_id HAVING count(*) > 1
