SELECT w.*, m.machine_type, m.production_line, m.criticality, m.site_id, s.site_name, s.region
FROM windows w LEFT JOIN machines m ON w.machine_id = m.machine_id LEFT JOIN sites s ON m.site_id = s.site_id
