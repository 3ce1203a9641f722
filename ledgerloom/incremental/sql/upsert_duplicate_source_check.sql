SELECT customer_id, count(*) AS record_count
FROM customer_updates
GROUP BY ALL
HAVING record_count > 1
