-- Shop loads whose day or revenue cannot be read.
SELECT reason, day, shop_id, zone, channel, revenue, visits, orders, loaded_at
FROM (SELECT *,
             CASE WHEN day IS NULL
                       OR NOT regexp_matches(day, '^\d{4}-\d{2}-\d{2}([T ].*)?$')
                       OR TRY_CAST(day AS TIMESTAMP) IS NULL THEN 'bad_day'
                  WHEN revenue IS NULL
                       OR NOT regexp_matches(trim(revenue), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$')
                       OR NOT isfinite(TRY_CAST(trim(revenue) AS DOUBLE)) THEN 'bad_revenue'
             END AS reason
      FROM shop_daily)
WHERE reason IS NOT NULL
