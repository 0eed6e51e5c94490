"""The reports and batch jobs users run."""
