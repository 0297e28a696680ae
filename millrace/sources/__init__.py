"""Sources and sinks: topic logs, named tables and plain output directories."""
