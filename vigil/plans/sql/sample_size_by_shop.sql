-- Per shop: largest round_div at most 1 over 5 samples and its rounded mean row.
WITH r AS (SELECT shop_id, line_id, amount, md5('42:' || CAST(line_id AS VARCHAR)) AS h FROM order_lines WHERE amount IS NOT NULL),
n AS (SELECT shop_id, line_id, amount, row_number() OVER (PARTITION BY shop_id ORDER BY h, line_id) AS rn FROM r),
s AS (SELECT shop_id, line_id, amount, rn, CAST(rn % 5 AS INTEGER) AS sample,
             row_number() OVER (PARTITION BY shop_id, rn % 5 ORDER BY rn) AS in_row FROM n),
c AS (SELECT shop_id, sample, in_row, avg(amount) OVER (PARTITION BY shop_id, sample ORDER BY in_row ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS rm FROM s),
d AS (SELECT *, lag(rm) OVER (PARTITION BY shop_id, sample ORDER BY in_row) AS prm FROM c),
cv AS (SELECT shop_id, sample, in_row, rm AS running_mean,
              CASE WHEN prm <> 0 THEN abs(1 - rm / prm) END AS avg_div,
              CAST(round(100 * CASE WHEN prm <> 0 THEN abs(1 - rm / prm) END) AS BIGINT) AS round_div
       FROM d),
best AS (SELECT shop_id, round_div, avg(in_row) AS ar,
                row_number() OVER (PARTITION BY shop_id ORDER BY round_div DESC) AS rk
         FROM cv WHERE round_div IS NOT NULL AND round_div <= 1 GROUP BY shop_id, round_div)
SELECT shop_id, round_div, CAST(round(ar) AS DOUBLE) AS average_row FROM best WHERE rk = 1
