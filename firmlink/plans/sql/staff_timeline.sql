WITH years AS (SELECT *, unnest(generate_series(year(first_day), year(last_day)))::INT AS calendar_year FROM covers)
SELECT company_id, calendar_year,
       count(*) FILTER (year(first_day) = calendar_year) AS starts,
       count(*) FILTER (ended AND year(last_day) = calendar_year) AS departures,
       count(DISTINCT person_id) FILTER (last_day >= least(make_date(calendar_year, 12, 31), DATE '2024-02-01')) AS year_end_staff
FROM years GROUP BY ALL HAVING starts + departures > 0
