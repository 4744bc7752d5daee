"""Sources and sinks: typed scans, edition files, validation and versioned publishing."""
