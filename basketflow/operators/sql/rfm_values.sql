-- uses: rfm_customer_values
-- Recency, frequency and monetary value per customer record.
SELECT customer_id, recency, frequency, monetary FROM rfm_customer_values
