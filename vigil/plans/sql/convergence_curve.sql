-- Running mean of each of the 10 samples and its relative change.
WITH r AS (SELECT line_id, amount, md5('42:' || CAST(line_id AS VARCHAR)) AS h FROM order_lines WHERE amount IS NOT NULL),
n AS (SELECT line_id, amount, row_number() OVER (ORDER BY h, line_id) AS rn FROM r),
s AS (SELECT line_id, amount, rn, CAST(rn % 10 AS INTEGER) AS sample,
             row_number() OVER (PARTITION BY rn % 10 ORDER BY rn) AS in_row FROM n),
c AS (SELECT sample, in_row, avg(amount) OVER (PARTITION BY sample ORDER BY in_row ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS rm FROM s),
d AS (SELECT *, lag(rm) OVER (PARTITION BY sample ORDER BY in_row) AS prm FROM c),
cv AS (SELECT sample, in_row, rm AS running_mean,
              CASE WHEN prm <> 0 THEN abs(1 - rm / prm) END AS avg_div,
              CAST(round(100 * CASE WHEN prm <> 0 THEN abs(1 - rm / prm) END) AS BIGINT) AS round_div
       FROM d)
SELECT sample, in_row, running_mean, avg_div, round_div FROM cv
