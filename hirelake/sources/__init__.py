"""Data sources and sinks: landed job board responses and warehouse tables."""
