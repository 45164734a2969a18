WITH versions AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY publisher_id, updated_at
            ORDER BY publisher_name DESC NULLS LAST, publisher_category DESC NULLS LAST,
                primary_domain DESC NULLS LAST, account_manager DESC NULLS LAST,
                country DESC NULLS LAST, created_at DESC NULLS LAST
        ) AS rn
        FROM publishers
    ) WHERE rn = 1
)
SELECT publisher_id, publisher_name,
    CASE WHEN publisher_category = 'mobile_gaming' THEN 'mobile gaming' ELSE publisher_category END
        AS publisher_category,
    lower(primary_domain) AS primary_domain,
    upper(country) AS country_code,
    updated_at AS valid_from,
    lead(updated_at) OVER (PARTITION BY publisher_id ORDER BY updated_at) AS valid_to,
    lead(updated_at) OVER (PARTITION BY publisher_id ORDER BY updated_at) IS NULL AS is_current
FROM versions
