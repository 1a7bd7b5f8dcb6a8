SELECT format('year={}/month={}/week={}', year, month, week) AS folder, count(*) AS row_count
FROM stored JOIN calendar USING (approach_date)
GROUP BY ALL
