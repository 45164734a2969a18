SELECT publisher_id, publisher_name, publisher_category, primary_domain, account_manager,
    country_code, created_at, updated_at
FROM stage_publishers
