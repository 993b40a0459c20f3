"""Sources and sinks: raw tables, delivered files and lines, and the versioned warehouse store."""
