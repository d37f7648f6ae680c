"""Models trained on position and price data."""
