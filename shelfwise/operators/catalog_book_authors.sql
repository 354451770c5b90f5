WITH RECURSIVE pd_s AS (SELECT seq, regexp_extract(regexp_replace(publish_date, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '([\p{L}\p{N}_]+)\s+([0-9]{1,2})(?:st|nd|rd|th)?\s+([0-9]{4})', 1) AS m1, regexp_extract(regexp_replace(publish_date, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '([\p{L}\p{N}_]+)\s+([0-9]{1,2})(?:st|nd|rd|th)?\s+([0-9]{4})', 2) AS d1,
    regexp_extract(regexp_replace(publish_date, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '([\p{L}\p{N}_]+)\s+([0-9]{1,2})(?:st|nd|rd|th)?\s+([0-9]{4})', 3) AS y1, regexp_extract(regexp_replace(publish_date, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '([\p{L}\p{N}_]+)\s+([0-9]{4})', 1) AS m2, regexp_extract(regexp_replace(publish_date, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '([\p{L}\p{N}_]+)\s+([0-9]{4})', 2) AS y2,
    regexp_extract(regexp_replace(publish_date, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '([0-9]{4})', 1) AS y3 FROM catalog_rows),
pd_w AS (SELECT seq, CASE WHEN m1 <> '' THEN 1 WHEN m2 <> '' THEN 2 WHEN y3 <> '' THEN 3 END AS w, * EXCLUDE (seq) FROM pd_s),
pd_p AS (SELECT seq, w,
    CASE w WHEN 1 THEN y1 WHEN 2 THEN y2 WHEN 3 THEN y3 END AS y,
    CASE w WHEN 1 THEN nullif(list_position(['january','february','march','april','may','june','july','august','september','october','november','december'], lower(m1)), 0) WHEN 2 THEN nullif(list_position(['january','february','march','april','may','june','july','august','september','october','november','december'], lower(m2)), 0) WHEN 3 THEN 1 END AS m,
    CASE w WHEN 1 THEN CAST(d1 AS INTEGER) WHEN 2 THEN 1 WHEN 3 THEN 1 END AS d FROM pd_w),
pd AS (SELECT seq, w, m, TRY_CAST(y || '-' || lpad(CAST(m AS VARCHAR), 2, '0') || '-' || lpad(CAST(d AS VARCHAR), 2, '0') AS DATE) AS dt FROM pd_p), fd_s AS (SELECT seq, regexp_extract(regexp_replace(first_publish_date, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '([\p{L}\p{N}_]+)\s+([0-9]{1,2})(?:st|nd|rd|th)?\s+([0-9]{4})', 1) AS m1, regexp_extract(regexp_replace(first_publish_date, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '([\p{L}\p{N}_]+)\s+([0-9]{1,2})(?:st|nd|rd|th)?\s+([0-9]{4})', 2) AS d1,
    regexp_extract(regexp_replace(first_publish_date, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '([\p{L}\p{N}_]+)\s+([0-9]{1,2})(?:st|nd|rd|th)?\s+([0-9]{4})', 3) AS y1, regexp_extract(regexp_replace(first_publish_date, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '([\p{L}\p{N}_]+)\s+([0-9]{4})', 1) AS m2, regexp_extract(regexp_replace(first_publish_date, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '([\p{L}\p{N}_]+)\s+([0-9]{4})', 2) AS y2,
    regexp_extract(regexp_replace(first_publish_date, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '([0-9]{4})', 1) AS y3 FROM catalog_rows),
fd_w AS (SELECT seq, CASE WHEN m1 <> '' THEN 1 WHEN m2 <> '' THEN 2 WHEN y3 <> '' THEN 3 END AS w, * EXCLUDE (seq) FROM fd_s),
fd_p AS (SELECT seq, w,
    CASE w WHEN 1 THEN y1 WHEN 2 THEN y2 WHEN 3 THEN y3 END AS y,
    CASE w WHEN 1 THEN nullif(list_position(['january','february','march','april','may','june','july','august','september','october','november','december'], lower(m1)), 0) WHEN 2 THEN nullif(list_position(['january','february','march','april','may','june','july','august','september','october','november','december'], lower(m2)), 0) WHEN 3 THEN 1 END AS m,
    CASE w WHEN 1 THEN CAST(d1 AS INTEGER) WHEN 2 THEN 1 WHEN 3 THEN 1 END AS d FROM fd_w),
fd AS (SELECT seq, w, m, TRY_CAST(y || '-' || lpad(CAST(m AS VARCHAR), 2, '0') || '-' || lpad(CAST(d AS VARCHAR), 2, '0') AS DATE) AS dt FROM fd_p),
base AS (SELECT c.seq, CASE WHEN bookId IS NULL OR bookId IN ('', 'null') THEN NULL ELSE regexp_replace(bookId, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') END AS book_key, CASE WHEN regexp_full_match(regexp_replace(bookId, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(bookId, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS BIGINT) END AS book_id, CASE WHEN title IS NULL OR title IN ('', 'null') THEN NULL ELSE regexp_replace(title, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') END AS title,
  CASE WHEN isbn IS NULL OR isbn IN ('', 'null') THEN NULL ELSE regexp_replace(isbn, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') END AS isbn, CASE WHEN isbn13 IS NULL OR isbn13 IN ('', 'null') THEN NULL ELSE regexp_replace(isbn13, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') END AS isbn13, list_filter(list_transform(string_split(coalesce(author, ''), ','), lambda x: regexp_replace(x, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')), lambda x: x <> '')[1:3] AS authors, list_filter(list_filter((CASE WHEN len(list_transform(string_split(coalesce(genres, ''), ','), lambda x: regexp_replace(x, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'))) > 58 THEN list_transform(string_split(coalesce(genres, ''), ','), lambda x: regexp_replace(x, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'))[59:] ELSE list_transform(string_split(coalesce(genres, ''), ','), lambda x: regexp_replace(x, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) END), lambda x: x <> ''), lambda x, i: list_position(list_filter((CASE WHEN len(list_transform(string_split(coalesce(genres, ''), ','), lambda x: regexp_replace(x, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'))) > 58 THEN list_transform(string_split(coalesce(genres, ''), ','), lambda x: regexp_replace(x, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'))[59:] ELSE list_transform(string_split(coalesce(genres, ''), ','), lambda x: regexp_replace(x, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) END), lambda x: x <> ''), x) = i)[1:5] AS genres,
  CASE WHEN CASE WHEN bookId IS NULL OR bookId IN ('', 'null') THEN NULL ELSE regexp_replace(bookId, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') END IS NULL OR CASE WHEN title IS NULL OR title IN ('', 'null') THEN NULL ELSE regexp_replace(title, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') END IS NULL THEN 'missing_key'
       WHEN CASE WHEN regexp_full_match(regexp_replace(bookId, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(bookId, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS BIGINT) END IS NULL THEN 'bad_id'
       WHEN (pd.w = 1 AND pd.m IS NOT NULL AND pd.dt IS NULL) OR (fd.w = 1 AND fd.m IS NOT NULL AND fd.dt IS NULL) THEN 'invalid_date' END AS reason,
  row_number() OVER (ORDER BY c.seq) AS rn
  FROM catalog_rows c JOIN pd ON pd.seq = c.seq JOIN fd ON fd.seq = c.seq),
walk(rn, ids, isbns, isbn13s, verdict) AS (
  SELECT 0, CAST([] AS BIGINT[]), CAST([] AS VARCHAR[]), CAST([] AS VARCHAR[]), CAST(NULL AS VARCHAR)
  UNION ALL
  SELECT rn, CASE WHEN v IS NULL THEN list_append(ids, book_id) ELSE ids END,
    CASE WHEN v IS NULL AND isbn IS NOT NULL THEN list_append(isbns, isbn) ELSE isbns END,
    CASE WHEN v IS NULL AND isbn13 IS NOT NULL THEN list_append(isbn13s, isbn13) ELSE isbn13s END, v
  FROM (SELECT b.rn, b.book_id, b.isbn, b.isbn13, w.ids, w.isbns, w.isbn13s,
      CASE WHEN b.reason IS NOT NULL THEN b.reason
           WHEN list_contains(w.ids, b.book_id) THEN 'duplicate_id'
           WHEN (b.isbn IS NOT NULL AND list_contains(w.isbns, b.isbn)) OR (b.isbn13 IS NOT NULL AND list_contains(w.isbn13s, b.isbn13)) THEN 'duplicate_isbn' END AS v
    FROM walk w JOIN base b ON b.rn = w.rn + 1)),
decided AS (SELECT b.*, w.verdict FROM base b JOIN walk w ON w.rn = b.rn)
SELECT DISTINCT book_id, unnest(authors) AS author_name FROM decided WHERE verdict IS NULL
