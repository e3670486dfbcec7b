"""Models trained on load history to predict row failures and retry success, and to group errors by cause."""
