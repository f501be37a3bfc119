-- uses: split_lines
-- The lists hold the positions of each file's double, int and bigint fields.
WITH judged AS (
    SELECT line_id, file_name, len(texts)::INT AS field_count,
        if(is_performance,
            len([i FOR i IN [3, 5, 6, 11, 12, 14, 15, 16, 17, 18, 19, 20, 21, 22, 23, 26, 27, 28, 31, 32]
                IF texts[i] IS NOT NULL AND numbers[i] IS NULL]),
            len([i FOR i IN [6, 9, 10, 12, 13] IF texts[i] IS NOT NULL AND numbers[i] IS NULL])
            + len([i FOR i IN [1, 7, 22, 23, 30]
                IF texts[i] IS NOT NULL AND TRY_CAST(trunc(numbers[i]) AS INT) IS NULL])
            + len([i FOR i IN [11] IF texts[i] IS NOT NULL AND TRY_CAST(trunc(numbers[i]) AS BIGINT) IS NULL])
        )::INT AS bad_numbers,
        if(is_performance, texts[1] IS NULL OR texts[2] IS NULL, texts[20] IS NULL) AS missing_key
    FROM split_lines
)
SELECT * FROM judged WHERE field_count <> 32 OR bad_numbers > 0 OR missing_key
