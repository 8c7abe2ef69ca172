"""Models trained on reviews and purchases."""
