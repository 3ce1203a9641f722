SELECT file_name, line_number, line_text, rejection_reason
FROM checked_lines
WHERE rejection_reason IS NOT NULL
