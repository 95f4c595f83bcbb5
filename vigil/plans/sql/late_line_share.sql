-- Per sale day: lines, lines later than one hour, longest delay, last arrival.
WITH l AS (SELECT DISTINCT ON (line_id) * FROM order_lines)
SELECT CAST(ts AS DATE) AS day,
       count(*) AS lines,
       count(*) FILTER (WHERE epoch_us(ingested_at) - epoch_us(ts) > 3600000000) AS late_lines,
       CAST(floor(max(epoch_us(ingested_at) - epoch_us(ts)) / 1000000) AS BIGINT) AS max_delay_seconds,
       max(ingested_at) AS settled_at
FROM l GROUP BY CAST(ts AS DATE)
