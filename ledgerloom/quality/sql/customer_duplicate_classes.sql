SELECT
    count(*) AS duplicate_customer_ids,
    sum(is_exact::INT)::BIGINT AS exact_duplicate_ids,
    sum(is_conflicting::INT)::BIGINT AS conflicting_duplicate_ids
FROM (
    SELECT bool_and(versions = 1) AS is_exact, bool_or(versions > 1) AS is_conflicting
    FROM repeated_key_versions
    WHERE table_name = 'customers'
    GROUP BY key_value
)
