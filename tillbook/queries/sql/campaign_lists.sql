WITH split AS (
    SELECT file_name, header, list_transform([3, 4, 6, 7], lambda row_no: list_filter(
        regexp_split_to_array(coalesce(header[row_no], ''), '[\t-\r\x85\pZ]*,[\t-\r\x85\pZ]*'),
        lambda piece: piece <> '')) AS pieces
    FROM {{sheet_files}}
    WHERE kind = 'promotion'
), parsed AS (
    SELECT *,
        list_transform([pieces[1][1], coalesce(pieces[1][2], pieces[1][1])], lambda t:
            CASE WHEN regexp_matches(t, '^\d{4}-\d\d-\d\d') AND t >= '0001'
            THEN try_cast(t[:10] AS DATE) END) AS dates,
        list_transform(pieces[3], lambda word: MAP {
            'SENIN': 'Monday', 'SELASA': 'Tuesday', 'RABU': 'Wednesday', 'KAMIS': 'Thursday',
            'JUMAT': 'Friday', 'SABTU': 'Saturday', 'MINGGU': 'Sunday'}[upper(word)]) AS days
    FROM split
)
SELECT file_name, concat(header[1], ' ', header[2]) AS description, header[5] AS trigger_sku,
    dates[1] AS start_date, dates[2] AS end_date, pieces[2] AS outlets,
    CASE WHEN list_count(days) = len(days) THEN days END AS weekdays,
    list_filter(list_transform(pieces[4], lambda piece:
        regexp_split_to_array(piece, '[\t-\r\x85\pZ]*-[\t-\r\x85\pZ]*')),
        lambda ends: len(ends) = 2) AS time_ranges,
    21 AS priority, CASE
    WHEN list_count(dates) < 2 THEN 'bad_date'
    WHEN weekdays IS NULL THEN 'bad_weekday'
    ELSE 'accepted' END AS verdict
FROM parsed
