"""Input tables, seed and trip files, link discovery, sinks and versioned warehouse tables."""
