WITH RECURSIVE uses AS (
    SELECT t.customer_id AS one, a.customer_id AS other
    FROM silver_transactions AS t
    JOIN silver_accounts AS a USING (account_id)
    WHERE t.customer_id IN (SELECT customer_id FROM silver_customers)
        AND a.customer_id IN (SELECT customer_id FROM silver_customers)
),
links AS MATERIALIZED (
    SELECT one, other FROM uses UNION SELECT other, one FROM uses
),
members (customer_id, group_id) USING KEY (customer_id) AS (
    SELECT customer_id, customer_id FROM silver_customers WHERE customer_id IS NOT NULL
    UNION ALL
    SELECT other, min(offered.group_id)
    FROM members AS offered
    JOIN links ON one = offered.customer_id
    JOIN recurring.members AS held ON held.customer_id = other
    WHERE offered.group_id < held.group_id
    GROUP BY other
)
SELECT
    customer_id,
    group_id,
    count(*) OVER (PARTITION BY group_id) AS group_size,
    coalesce(sum(alerts) OVER (PARTITION BY group_id), 0)::BIGINT AS group_alerts
FROM members
LEFT JOIN (SELECT customer_id, count(*) AS alerts FROM silver_aml_alerts GROUP BY ALL) USING (customer_id)
