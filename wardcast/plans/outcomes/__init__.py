"""Reports on members' care utilization and subsequent hospital days."""
