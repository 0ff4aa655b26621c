SELECT nullif(id, '') AS id, nullif(name, '') AS name, nullif(website, '') AS website,
    nullif(industry, '') AS industry, nullif(manager, '') AS manager
FROM dds_clients WHERE is_active
