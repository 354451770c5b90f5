SELECT b.book_id, b.title, max(i.unit_price) AS highest_price_sold, min(i.unit_price) AS lowest_price_sold,
  b.price AS current_price FROM order_items i JOIN books b ON b.book_id = i.book_id GROUP BY b.book_id, b.title, b.price
