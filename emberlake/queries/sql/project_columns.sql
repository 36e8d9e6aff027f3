SELECT id, incident_date, battalion, neighborhood_district, supervisor_district FROM incidents
