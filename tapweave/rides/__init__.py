"""Ride analytics: timelines, journeys, transfers, gate taps and activity over time."""
