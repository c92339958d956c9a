"""Sources and sinks: raw feeds, CSV, landing, catalog publishing and JDBC."""
