"""Sources and sinks: declared-schema readers and the writers of extracts and result tables."""
