"""Generic, skew-resistant DataFrame operators with no football-specific logic."""
