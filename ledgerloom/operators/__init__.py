"""Table operators: latest versions, joins and lookups, commit ranges, checks, graphs and reports."""
