"""Sources and sinks: topic records, store tables and clients, versioned tables."""
