"""Reading feeds and stored tables, writing derived tables and exports."""
