SELECT
    publisher_id,
    publisher_name,
    CASE WHEN publisher_category = 'mobile_gaming' THEN 'mobile gaming' ELSE publisher_category END
        AS publisher_category,
    lower(primary_domain) AS primary_domain,
    account_manager,
    upper(country) AS country_code,
    created_at,
    updated_at
FROM (
    SELECT *,
        row_number() OVER (
            PARTITION BY publisher_id
            ORDER BY updated_at DESC NULLS LAST, publisher_name DESC NULLS LAST,
                publisher_category DESC NULLS LAST, primary_domain DESC NULLS LAST,
                account_manager DESC NULLS LAST, country DESC NULLS LAST,
                created_at DESC NULLS LAST
        ) AS rn
    FROM publishers
    WHERE CAST(updated_at AS DATE) >= DATE '2023-01-01'
) AS ranked
WHERE rn = 1
