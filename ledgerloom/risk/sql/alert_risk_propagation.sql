WITH RECURSIVE payments AS (
    SELECT 'C' || customer_id AS customer, 'M' || merchant_id AS merchant, count(*) AS weight
    FROM silver_transactions
    WHERE status = 'SUCCESS' AND customer_id IS NOT NULL AND merchant_id IS NOT NULL
    GROUP BY ALL
),
links AS MATERIALIZED (
    SELECT sender, receiver, weight / sum(weight) OVER (PARTITION BY sender) AS share
    FROM (
        SELECT customer AS sender, merchant AS receiver, weight FROM payments
        UNION ALL
        SELECT merchant, customer, weight FROM payments
    )
),
seeds AS (
    SELECT customer AS party, 1 / count(*) OVER () AS base
    FROM (
        SELECT customer FROM payments
        INTERSECT
        SELECT 'C' || customer_id FROM silver_aml_alerts WHERE severity IN ('HIGH', 'CRITICAL')
    )
),
bases AS MATERIALIZED (
    SELECT DISTINCT sender AS party, coalesce(base, 0) AS base FROM links LEFT JOIN seeds ON seeds.party = sender
),
scores (iteration, party, score) AS (
    SELECT 0, party, base FROM bases
    UNION ALL
    SELECT iteration + 1, receiver, 0.15 * base + 0.85 * sum(score * share)
    FROM scores
    JOIN links ON sender = scores.party
    JOIN bases ON bases.party = receiver
    WHERE iteration < 20
    GROUP BY iteration, receiver, base
)
SELECT if(party[1] = 'C', 'CUSTOMER', 'MERCHANT') AS party_type, party[2:] AS party_id, score AS risk_score
FROM scores
WHERE iteration = 20
