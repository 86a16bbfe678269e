-- Storage events with redeliveries dropped.
SELECT DISTINCT * FROM file_events
