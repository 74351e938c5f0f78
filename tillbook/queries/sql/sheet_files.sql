-- Each file with its submitter and the values of column B by row number.
SELECT file_name, kind, first(submitted_by ORDER BY row_no) AS submitter,
    map(list(row_no), list(texts[2])) AS header,
    any_value(dates[2]) FILTER (row_no = 1) AS first_date,
    any_value(numbers[2]) FILTER (row_no = 4) AS fourth_number
FROM {{sheet_values}}
GROUP BY ALL
