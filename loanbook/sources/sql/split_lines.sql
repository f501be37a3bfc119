-- The lines of release files that are not blank, with each field as text and, where it is one, as a number.
WITH stripped AS (
    SELECT line_id, file_name,
        regexp_replace(line, '^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$', '', 'g') AS line
    FROM release_lines
    WHERE file_name SIMILAR TO 'historical_data_(time_)?[0-9]{4}Q[1-4]\.txt'
), fields AS (
    SELECT line_id, file_name, [nullif(field, '') FOR field IN string_split(line, '|')] AS texts
    FROM stripped
    WHERE line <> ''
)
SELECT *, contains(file_name, 'time') AS is_performance,
    file_name[-10:-7]::INT AS year, file_name[-5]::INT AS quarter,
    [
        if(field SIMILAR TO '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*'
            AND isfinite(TRY_CAST(field AS DOUBLE)), TRY_CAST(field AS DOUBLE), NULL)
        FOR field IN texts
    ] AS numbers
FROM fields
