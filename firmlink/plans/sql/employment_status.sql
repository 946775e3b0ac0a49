SELECT seq, start_day, end_day,
       CASE WHEN end_date IS NOT NULL AND end_day IS NULL THEN 'invalid' WHEN ended THEN 'ended' ELSE 'current' END AS status
FROM dated_employments WHERE load_no = 1
