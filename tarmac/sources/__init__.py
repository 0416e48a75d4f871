"""Data sources and sinks: warehouse tables, raw files, topics and result stores."""
