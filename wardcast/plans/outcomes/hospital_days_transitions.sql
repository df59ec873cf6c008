WITH per_member AS (
    SELECT max(daysinhospital) FILTER (year_mm = 'Y1' AND daysinhospital >= 0) AS days_y2,
           max(daysinhospital) FILTER (year_mm = 'Y2' AND daysinhospital >= 0) AS days_y3
    FROM ${training_spine}
    WHERE memberid_mm IS NOT NULL
    GROUP BY memberid_mm
)
SELECT days_y2, days_y3, count(*) AS member_count,
       count(*) / sum(count(*)) OVER (PARTITION BY days_y2) AS share
FROM per_member
GROUP BY days_y2, days_y3
