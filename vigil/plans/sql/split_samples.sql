-- Line amounts ordered by md5('42:' || line_id), numbered and dealt into 10 samples.
WITH r AS (SELECT line_id, amount, md5('42:' || CAST(line_id AS VARCHAR)) AS h FROM order_lines WHERE amount IS NOT NULL),
n AS (SELECT line_id, amount, row_number() OVER (ORDER BY h, line_id) AS rn FROM r),
s AS (SELECT line_id, amount, rn, CAST(rn % 10 AS INTEGER) AS sample,
             row_number() OVER (PARTITION BY rn % 10 ORDER BY rn) AS in_row FROM n)
SELECT line_id, amount, rn, sample, in_row FROM s
