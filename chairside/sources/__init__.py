"""Sources and sinks: declared schemas, table loading, census, bulk writes."""
