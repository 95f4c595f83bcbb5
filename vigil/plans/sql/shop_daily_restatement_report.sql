-- Keys loaded with at least two distinct revenue texts.
SELECT day, shop_id, channel,
       count(*) AS loads,
       count(DISTINCT revenue) AS versions,
       min(loaded_at) AS first_loaded_at,
       max(loaded_at) AS last_loaded_at,
       max(revenue) FILTER (WHERE loaded_at = first_at) AS first_revenue,
       max(revenue) FILTER (WHERE loaded_at = last_at) AS last_revenue
FROM (SELECT *, min(loaded_at) OVER w AS first_at, max(loaded_at) OVER w AS last_at
      FROM shop_daily WINDOW w AS (PARTITION BY day, shop_id, channel))
GROUP BY day, shop_id, channel
HAVING count(DISTINCT revenue) >= 2
