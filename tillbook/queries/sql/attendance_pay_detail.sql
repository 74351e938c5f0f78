SELECT employee_id, full_name, organisation, job_position, work_date,
    ['Senin', 'Selasa', 'Rabu', 'Kamis', 'Jumat', 'Sabtu', 'Minggu'][day_no] AS day_name,
    printf('%02d:%02d', in_minute // 60, in_minute % 60) AS check_in,
    printf('%02d:%02d', out_minute // 60, out_minute % 60) AS check_out,
    overtime, meal, deduction
FROM {{daily_pay}}
WHERE overtime > 0 OR deduction > 0
