"""Reading raw tables and landed documents; bronze namespaces and loads."""
