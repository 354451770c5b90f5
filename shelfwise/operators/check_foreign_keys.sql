SELECT DISTINCT 'book_authors' AS table_name, 'book_id' AS column_name, CAST(c.book_id AS BIGINT) AS orphan_key FROM book_authors c WHERE c.book_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM books p WHERE p.book_id = c.book_id)
UNION ALL
SELECT DISTINCT 'book_authors' AS table_name, 'author_id' AS column_name, CAST(c.author_id AS BIGINT) AS orphan_key FROM book_authors c WHERE c.author_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM authors p WHERE p.author_id = c.author_id)
UNION ALL
SELECT DISTINCT 'book_categories' AS table_name, 'book_id' AS column_name, CAST(c.book_id AS BIGINT) AS orphan_key FROM book_categories c WHERE c.book_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM books p WHERE p.book_id = c.book_id)
UNION ALL
SELECT DISTINCT 'book_categories' AS table_name, 'category_id' AS column_name, CAST(c.category_id AS BIGINT) AS orphan_key FROM book_categories c WHERE c.category_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM categories p WHERE p.category_id = c.category_id)
UNION ALL
SELECT DISTINCT 'book_orders' AS table_name, 'customer_id' AS column_name, CAST(c.customer_id AS BIGINT) AS orphan_key FROM book_orders c WHERE c.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM customers p WHERE p.customer_id = c.customer_id)
UNION ALL
SELECT DISTINCT 'order_items' AS table_name, 'order_id' AS column_name, CAST(c.order_id AS BIGINT) AS orphan_key FROM order_items c WHERE c.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM book_orders p WHERE p.order_id = c.order_id)
UNION ALL
SELECT DISTINCT 'order_items' AS table_name, 'book_id' AS column_name, CAST(c.book_id AS BIGINT) AS orphan_key FROM order_items c WHERE c.book_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM books p WHERE p.book_id = c.book_id)
UNION ALL
SELECT DISTINCT 'payments' AS table_name, 'order_id' AS column_name, CAST(c.order_id AS BIGINT) AS orphan_key FROM payments c WHERE c.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM book_orders p WHERE p.order_id = c.order_id)
UNION ALL
SELECT DISTINCT 'reviews' AS table_name, 'customer_id' AS column_name, CAST(c.customer_id AS BIGINT) AS orphan_key FROM reviews c WHERE c.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM customers p WHERE p.customer_id = c.customer_id)
UNION ALL
SELECT DISTINCT 'reviews' AS table_name, 'book_id' AS column_name, CAST(c.book_id AS BIGINT) AS orphan_key FROM reviews c WHERE c.book_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM books p WHERE p.book_id = c.book_id)
UNION ALL
SELECT DISTINCT 'wishlists' AS table_name, 'customer_id' AS column_name, CAST(c.customer_id AS BIGINT) AS orphan_key FROM wishlists c WHERE c.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM customers p WHERE p.customer_id = c.customer_id)
UNION ALL
SELECT DISTINCT 'wishlists' AS table_name, 'book_id' AS column_name, CAST(c.book_id AS BIGINT) AS orphan_key FROM wishlists c WHERE c.book_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM books p WHERE p.book_id = c.book_id)
