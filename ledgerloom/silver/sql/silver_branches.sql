SELECT *
FROM standardised_branches AS record
QUALIFY row_number() OVER (
    PARTITION BY branch_id
    ORDER BY list_count([branch_name, city, state, branch_type]) DESC, record
) = 1
