"""Models trained on the stored games."""
