"""Business reports over the normalised tables."""
