"""Plans: the warehouse, the ETL pipelines, reports and the runnable jobs."""
