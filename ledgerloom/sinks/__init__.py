"""Table and file sinks: partitioned tables, dynamic partition overwrite, append, replace."""
