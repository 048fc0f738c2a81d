-- uses: incident_triage
SELECT event_name, empty_hours, first_missing_hour
FROM incident_triage
WHERE event_name = 'purchase_completed'
