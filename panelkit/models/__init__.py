"""Feature frames, linear inference and cross-validated MLlib models."""
