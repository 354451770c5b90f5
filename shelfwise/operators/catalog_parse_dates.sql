WITH pd_s AS (SELECT seq, regexp_extract(regexp_replace(publish_date, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '([\p{L}\p{N}_]+)\s+([0-9]{1,2})(?:st|nd|rd|th)?\s+([0-9]{4})', 1) AS m1, regexp_extract(regexp_replace(publish_date, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '([\p{L}\p{N}_]+)\s+([0-9]{1,2})(?:st|nd|rd|th)?\s+([0-9]{4})', 2) AS d1,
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
fd AS (SELECT seq, w, m, TRY_CAST(y || '-' || lpad(CAST(m AS VARCHAR), 2, '0') || '-' || lpad(CAST(d AS VARCHAR), 2, '0') AS DATE) AS dt FROM fd_p)
SELECT c.seq, pd.dt AS publish_date, fd.dt AS first_publish_date FROM catalog_rows c JOIN pd ON pd.seq = c.seq JOIN fd ON fd.seq = c.seq
