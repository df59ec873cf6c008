"""Quality checks for data that the permissive feature build would silently drop or duplicate."""
