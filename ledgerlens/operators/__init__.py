"""DataFrame -> DataFrame steps of the load and the reports."""
