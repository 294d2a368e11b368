SELECT c.event_id, c.machine_id, c.site_id AS reading_site_id, m.site_id AS machine_site_id
FROM clean c JOIN machines m ON c.machine_id = m.machine_id WHERE c.site_id IS DISTINCT FROM m.site_id
