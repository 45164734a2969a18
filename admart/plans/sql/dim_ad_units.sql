SELECT u.*, p.publisher_name, p.publisher_category
FROM stage_ad_units AS u
LEFT JOIN dim_publishers AS p ON u.publisher_id = p.publisher_id
