-- The advertising facts that reach a stored client.
SELECT f.*, name AS client_name, industry, manager
FROM {campaign_facts} AS f JOIN dds_clients AS c ON c.id = client_id
