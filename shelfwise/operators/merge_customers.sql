WITH a AS (
  SELECT *, lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS e FROM customers
), m AS (
  SELECT *, min(customer_id) OVER (PARTITION BY e, CASE WHEN coalesce(e, '') = '' THEN customer_id END) AS stays FROM a
)
SELECT stays AS customer_id, any_value(e) AS email,
  arg_min(phone, customer_id) FILTER (WHERE phone IS NOT NULL) AS phone, min(created_at) AS created_at,
  count(*) AS accounts,
  (SELECT count(DISTINCT order_id) FROM book_orders o JOIN m x USING (customer_id) WHERE x.stays = m.stays) AS orders,
  (SELECT count(DISTINCT review_id) FROM reviews o JOIN m x USING (customer_id) WHERE x.stays = m.stays) AS reviews,
  (SELECT count(DISTINCT book_id) FROM wishlists o JOIN m x USING (customer_id) WHERE x.stays = m.stays) AS wishlist_items
FROM m GROUP BY stays
