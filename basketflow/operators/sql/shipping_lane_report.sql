WITH points AS (
    SELECT prefix, median(lat) AS lat, median(lng) AS lng
    FROM (SELECT DISTINCT geolocation_zip_code_prefix AS prefix, geolocation_lat AS lat, geolocation_lng AS lng
          FROM geolocation
          WHERE NOT isnan(geolocation_lat) AND NOT isnan(geolocation_lng)
            AND abs(geolocation_lat) <= 90 AND abs(geolocation_lng) <= 180)
    GROUP BY prefix
), shipments AS (
    SELECT order_id, seller_id, sum(coalesce(freight_value, 0)) AS freight FROM order_items GROUP BY order_id, seller_id
), located AS (
    SELECT coalesce(s.seller_state, 'Unknown') AS seller_state, c.customer_state, h.freight,
           CASE WHEN o.order_delivered_customer_date >= o.order_purchase_timestamp
                THEN date_diff('day', o.order_purchase_timestamp::DATE, o.order_delivered_customer_date::DATE) END AS delivery_days,
           radians(a.lat) AS lat1, radians(a.lng) AS lng1, radians(b.lat) AS lat2, radians(b.lng) AS lng2
    FROM shipments h JOIN shop_orders o ON o.order_id = h.order_id AND o.order_status = 'delivered'
    LEFT JOIN customers c ON c.customer_id = o.customer_id LEFT JOIN sellers s ON s.seller_id = h.seller_id
    LEFT JOIN points a ON a.prefix = s.seller_zip_code_prefix LEFT JOIN points b ON b.prefix = c.customer_zip_code_prefix
)
SELECT seller_state, customer_state, count(*) AS shipments, count(lat1 + lat2) AS located_shipments,
       avg(6371 * atan2(sqrt((cos(lat2) * sin(lng2 - lng1)) ** 2
                             + (cos(lat1) * sin(lat2) - sin(lat1) * cos(lat2) * cos(lng2 - lng1)) ** 2),
                        sin(lat1) * sin(lat2) + cos(lat1) * cos(lat2) * cos(lng2 - lng1))) AS avg_distance_km,
       avg(delivery_days) AS avg_delivery_days, avg(freight) AS avg_freight
FROM located
GROUP BY ALL
