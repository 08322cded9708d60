"""Skew-resistant DataFrame operators for cases where plain SQL would send a hot key to a single task."""
