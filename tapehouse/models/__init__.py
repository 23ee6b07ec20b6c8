"""Models for fitting and scoring market data."""
