SELECT row_number() OVER (
           ORDER BY incident_date DESC NULLS FIRST, battalion NULLS LAST,
                    neighborhood_district NULLS LAST, supervisor_district NULLS LAST) AS row_no, *
FROM daily_counts
