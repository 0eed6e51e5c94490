"""DataFrame -> DataFrame steps shared by the reports and jobs."""
