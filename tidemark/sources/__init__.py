"""Reading the raw tables and files, writing sinks, and JDBC access."""
