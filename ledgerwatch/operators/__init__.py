"""DataFrame-to-DataFrame operators of the warehouse, reports, mining and monitoring."""
