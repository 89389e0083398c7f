"""Source-agnostic DataFrame transformations and models."""
