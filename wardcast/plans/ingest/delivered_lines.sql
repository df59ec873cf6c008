-- Each line after a header, with its fields and its file's header names.
WITH bare AS (
    SELECT *, regexp_replace(line_text, if(line_no = 1, '^\x{FEFF}|\r$', '\r$'), '', 'g') AS text
    FROM claim_csv_lines
),
split AS (
    SELECT *, [
        nullif(regexp_replace(field, '^"(.*)"$', '\1'), '')
        FOR field IN regexp_extract_all(text || ',', '("[^"]*"|[^,]*),', 1)
    ] AS fields
    FROM bare
)
SELECT line.*, [lower(name) FOR name IN head.fields] AS names
FROM split line
LEFT JOIN split head ON head.file_name = line.file_name AND head.line_no = 1
WHERE line.line_no > 1
