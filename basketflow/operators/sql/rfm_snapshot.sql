-- uses: rfm_order_values
-- One day after the latest delivered purchase.
SELECT max(order_purchase_timestamp) + INTERVAL 1 DAY AS snapshot_date FROM rfm_order_values
