"""Skew-resistant DataFrame operators that stay balanced when most rows share one key or value."""
