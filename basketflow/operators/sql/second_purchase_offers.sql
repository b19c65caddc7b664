-- uses: rfm_segments_by_person
SELECT p.customer_unique_id, m.order_id, m.delivery_days, 15 AS discount_pct, day AS valid_from, day + 30 AS valid_until
FROM rfm_segments_by_person s JOIN customers p USING (customer_unique_id) JOIN master_orders m USING (customer_id),
     (SELECT (max(order_purchase_timestamp) + INTERVAL 1 DAY)::DATE AS day
      FROM master_orders JOIN customers USING (customer_id) WHERE order_status = 'delivered')
WHERE s.customer_segment = 'Recent New Customers' AND m.order_status = 'delivered' AND m.delivery_days < 14
