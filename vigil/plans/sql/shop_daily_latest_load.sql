-- Current row per (day, shop_id, channel): latest load, then greatest values.
SELECT day, shop_id, channel, zone, revenue, visits, orders, loaded_at, loads
FROM (SELECT *,
             row_number() OVER (PARTITION BY day, shop_id, channel
                                ORDER BY loaded_at DESC NULLS LAST, revenue DESC NULLS LAST,
                                         visits DESC NULLS LAST, orders DESC NULLS LAST,
                                         zone DESC NULLS LAST) AS rk,
             count(*) OVER (PARTITION BY day, shop_id, channel) AS loads
      FROM shop_daily)
WHERE rk = 1
