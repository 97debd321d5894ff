"""Approximate queries using mergeable sketches, for metrics too expensive to compute exactly."""
