SELECT ad_unit_id, publisher_id, ad_unit_name, ad_format, ad_size, placement_type, is_active,
    CAST(created_at AS DATE) AS created_at
FROM (
    SELECT *,
        row_number() OVER (
            PARTITION BY ad_unit_id
            ORDER BY created_at DESC NULLS LAST, publisher_id DESC NULLS LAST,
                ad_unit_name DESC NULLS LAST, ad_format DESC NULLS LAST,
                ad_size DESC NULLS LAST, placement_type DESC NULLS LAST,
                is_active DESC NULLS LAST
        ) AS rn
    FROM ad_units
) AS ranked
WHERE rn = 1
