-- Each line that is neither a header nor empty, with its unquoted fields and its fault, if any.
SELECT
    *,
    [
        nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')
        FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
    ] AS fields,
    CASE
        WHEN NOT regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),){11}') THEN 'WRONG_FIELD_COUNT'
        WHEN NOT regexp_full_match(fields[8], ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *') THEN 'BAD_AMOUNT'
    END AS rejection_reason
FROM transaction_file_lines
WHERE line_number <> 1 AND line_text <> ''
