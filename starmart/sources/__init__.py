"""Reading raw feeds and writing warehouse tables."""
