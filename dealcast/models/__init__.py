"""Feature encoding, the win and close-time models, and their evaluation."""
