"""Monitor the physical statistics of warehouse tables and track their change history with Spark."""
