-- uses: cohort_offsets
SELECT cohort_ym, coalesce(COLUMNS('^m\d+$'), 0) AS '\0'
FROM (SELECT cohort_ym, 'm' || month_offset AS month, active_customers FROM cohort_offsets)
    PIVOT (max(active_customers) FOR month IN
           ('m0', 'm1', 'm2', 'm3', 'm4', 'm5', 'm6', 'm7', 'm8', 'm9', 'm10', 'm11', 'm12'))
