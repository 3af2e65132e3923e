"""Time-of-day reports: game statistics by start hour."""
