"""Reports on the event logs: volumes, journeys and accounts."""
