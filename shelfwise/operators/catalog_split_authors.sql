WITH a AS (SELECT seq, list_filter(list_transform(string_split(coalesce(author, ''), ','), lambda x: regexp_replace(x, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')), lambda x: x <> '')[1:3] AS l FROM catalog_rows)
SELECT seq, CAST(i AS INTEGER) AS pos, l[i] AS author_name FROM a, range(1, len(l) + 1) r(i)
