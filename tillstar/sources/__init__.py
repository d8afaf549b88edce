"""Data sources and sinks: CSV deliveries, warehouse storage, JDBC and scratch space."""
