"""Reading the raw feeds and storing warehouse tables."""
