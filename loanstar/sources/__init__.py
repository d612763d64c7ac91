"""Sources and sinks: landing tables, JSON documents, seeds, uploads, writes."""
