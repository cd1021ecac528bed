"""Sources and sinks: landed sheet tables, passenger tables, CSV and partitioned reports."""
