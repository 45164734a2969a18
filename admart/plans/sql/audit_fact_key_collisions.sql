SELECT unique_key, CAST(count(*) AS BIGINT) AS fact_rows,
    list_sort(list(DISTINCT publisher_name)) AS publisher_names,
    CAST(sum(ad_requests) AS BIGINT) AS ad_requests
FROM fact_daily_full
GROUP BY unique_key
HAVING count(*) > 1
