SELECT * REPLACE (
    coalesce(array_to_string(outlets, '|'), '') AS outlets,
    if(weekdays = [], '', array_to_string(weekdays, '|')) AS weekdays,
    coalesce(array_to_string(
        list_transform(time_ranges, lambda ends: ends[1] || '-' || ends[2]), '|'), ''
    ) AS time_ranges
)
FROM {{campaign_lists}}
