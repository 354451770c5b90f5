SELECT DISTINCT * FROM (
SELECT 'books' AS table_name, 'not_null(title)' AS rule, CAST(book_id AS VARCHAR) AS row_key FROM books WHERE title IS NULL
UNION ALL
SELECT 'books' AS table_name, 'not_null(price)' AS rule, CAST(book_id AS VARCHAR) AS row_key FROM books WHERE price IS NULL
UNION ALL
SELECT 'books' AS table_name, 'max_length(title,255)' AS rule, CAST(book_id AS VARCHAR) AS row_key FROM books WHERE title IS NOT NULL AND length(title) > 255
UNION ALL
SELECT 'books' AS table_name, 'max_length(series,255)' AS rule, CAST(book_id AS VARCHAR) AS row_key FROM books WHERE series IS NOT NULL AND length(series) > 255
UNION ALL
SELECT 'books' AS table_name, 'max_length(isbn,20)' AS rule, CAST(book_id AS VARCHAR) AS row_key FROM books WHERE isbn IS NOT NULL AND length(isbn) > 20
UNION ALL
SELECT 'books' AS table_name, 'max_length(isbn13,20)' AS rule, CAST(book_id AS VARCHAR) AS row_key FROM books WHERE isbn13 IS NOT NULL AND length(isbn13) > 20
UNION ALL
SELECT 'books' AS table_name, 'max_length(language,50)' AS rule, CAST(book_id AS VARCHAR) AS row_key FROM books WHERE language IS NOT NULL AND length(language) > 50
UNION ALL
SELECT 'authors' AS table_name, 'max_length(author_name,255)' AS rule, CAST(author_id AS VARCHAR) AS row_key FROM authors WHERE author_name IS NOT NULL AND length(author_name) > 255
UNION ALL
SELECT 'categories' AS table_name, 'max_length(category_name,100)' AS rule, CAST(category_id AS VARCHAR) AS row_key FROM categories WHERE category_name IS NOT NULL AND length(category_name) > 100
UNION ALL
SELECT 'customers' AS table_name, 'not_null(first_name)' AS rule, CAST(customer_id AS VARCHAR) AS row_key FROM customers WHERE first_name IS NULL
UNION ALL
SELECT 'customers' AS table_name, 'not_null(last_name)' AS rule, CAST(customer_id AS VARCHAR) AS row_key FROM customers WHERE last_name IS NULL
UNION ALL
SELECT 'customers' AS table_name, 'not_null(email)' AS rule, CAST(customer_id AS VARCHAR) AS row_key FROM customers WHERE email IS NULL
UNION ALL
SELECT 'customers' AS table_name, 'max_length(first_name,100)' AS rule, CAST(customer_id AS VARCHAR) AS row_key FROM customers WHERE first_name IS NOT NULL AND length(first_name) > 100
UNION ALL
SELECT 'customers' AS table_name, 'max_length(last_name,100)' AS rule, CAST(customer_id AS VARCHAR) AS row_key FROM customers WHERE last_name IS NOT NULL AND length(last_name) > 100
UNION ALL
SELECT 'customers' AS table_name, 'max_length(email,255)' AS rule, CAST(customer_id AS VARCHAR) AS row_key FROM customers WHERE email IS NOT NULL AND length(email) > 255
UNION ALL
SELECT 'customers' AS table_name, 'max_length(phone,20)' AS rule, CAST(customer_id AS VARCHAR) AS row_key FROM customers WHERE phone IS NOT NULL AND length(phone) > 20
UNION ALL
SELECT 'book_orders' AS table_name, 'not_null(customer_id)' AS rule, CAST(order_id AS VARCHAR) AS row_key FROM book_orders WHERE customer_id IS NULL
UNION ALL
SELECT 'book_orders' AS table_name, 'allowed(status)' AS rule, CAST(order_id AS VARCHAR) AS row_key FROM book_orders WHERE status IS NOT NULL AND status NOT IN ('Pending', 'Processing', 'Shipped', 'Delivered', 'Cancelled')
UNION ALL
SELECT 'order_items' AS table_name, 'not_null(quantity)' AS rule, CAST(order_item_id AS VARCHAR) AS row_key FROM order_items WHERE quantity IS NULL
UNION ALL
SELECT 'order_items' AS table_name, 'not_null(unit_price)' AS rule, CAST(order_item_id AS VARCHAR) AS row_key FROM order_items WHERE unit_price IS NULL
UNION ALL
SELECT 'order_items' AS table_name, 'check(quantity > 0)' AS rule, CAST(order_item_id AS VARCHAR) AS row_key FROM order_items WHERE quantity IS NOT NULL AND NOT (quantity > 0)
UNION ALL
SELECT 'payments' AS table_name, 'not_null(amount)' AS rule, CAST(payment_id AS VARCHAR) AS row_key FROM payments WHERE amount IS NULL
UNION ALL
SELECT 'payments' AS table_name, 'allowed(payment_method)' AS rule, CAST(payment_id AS VARCHAR) AS row_key FROM payments WHERE payment_method IS NOT NULL AND payment_method NOT IN ('Credit Card', 'Debit Card', 'UPI', 'Net Banking', 'Cash on Delivery')
UNION ALL
SELECT 'payments' AS table_name, 'allowed(payment_status)' AS rule, CAST(payment_id AS VARCHAR) AS row_key FROM payments WHERE payment_status IS NOT NULL AND payment_status NOT IN ('Pending', 'Completed', 'Failed', 'Refunded')
UNION ALL
SELECT 'reviews' AS table_name, 'check(rating between 1 and 5)' AS rule, CAST(review_id AS VARCHAR) AS row_key FROM reviews WHERE rating IS NOT NULL AND NOT (rating BETWEEN 1 AND 5)
)
