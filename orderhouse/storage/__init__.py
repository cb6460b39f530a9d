"""Storage utilities for staging intermediate tables and publishing completed output."""
