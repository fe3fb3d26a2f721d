"""Outputs: message topics, daily archives, labelled text taps and versioned
tables."""
