-- uses: rfm_segments
SELECT customer_segment, count(*) AS customers FROM rfm_segments GROUP BY customer_segment
