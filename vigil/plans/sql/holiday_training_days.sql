-- Training days of 'Revenue by zone and channel' that are RU holidays.
WITH s AS (
    SELECT CASE WHEN regexp_matches(day, '^\d{4}-\d{2}-\d{2}([T ].*)?$') THEN TRY_CAST(day AS TIMESTAMP) END AS date_col,
           concat_ws('.', zone, channel) AS group_cols,
           CAST(visits AS DOUBLE) AS population
    FROM shop_daily),
t AS (SELECT group_cols, CAST(date_col AS DATE) AS day FROM s
      WHERE date_col > (SELECT max(date_col) FROM s) - INTERVAL 120 DAY
        AND population >= 50 AND date_col < TIMESTAMP '2024-06-30 00:00:00')
SELECT DISTINCT t.group_cols, t.day, c.holiday
FROM t JOIN holiday_calendar c ON c.day = t.day
WHERE upper(trim(c.region)) = 'RU' AND c.holiday IS NOT NULL
