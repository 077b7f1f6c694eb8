"""Silver layer: transform raw text into typed, cleaned and versioned trips."""
