"""Sources and sinks: tables, page snapshots, dump text, item feeds, archives."""
