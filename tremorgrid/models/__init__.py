"""Models fitted to the event history."""
