"""Configuration: alias specs and reader settings."""
