"""Writers for message, error, state and event tables."""
