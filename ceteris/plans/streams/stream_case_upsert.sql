SELECT area_id, report_date, confirmed, deaths, received_at
FROM case_counts
QUALIFY row_number() OVER (
    PARTITION BY area_id, report_date ORDER BY received_at DESC, confirmed DESC NULLS LAST, deaths DESC NULLS LAST
) = 1
