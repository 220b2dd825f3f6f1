"""Models trained on the feeds, and the order proposals derived from them."""
