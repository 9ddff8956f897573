"""Sources and sinks: flat tables, versioned table store, JSON files, HTTP and JDBC."""
