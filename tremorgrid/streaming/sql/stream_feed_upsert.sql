SELECT * EXCLUDE (raw) FROM $quakes_after_polls
