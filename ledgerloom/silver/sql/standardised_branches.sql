SELECT
    branch_id,
    trim(branch_name, ' ') AS branch_name,
    upper(trim(city, ' ')) AS city,
    upper(trim(state, ' ')) AS state,
    upper(trim(branch_type, ' ')) AS branch_type
FROM bank_branches
